"""The platform's attempts API as a partitioned Spark data source.

One request per (client, day) window: ``GET url?client=..&client_key=..&start=..&end=..``
with the day's bounds ``YYYY-MM-DD 00:00:00.000000`` and
``YYYY-MM-DD 23:59:59.999999``. Each window is an input partition, so the
requests run on executors in parallel rather than in the driver. The source
returns the responses as they came (the ``feed_responses`` shape); decoding
bodies into records, listing failures and validation happen downstream in
Spark (``sources.responses``, ``operators.validate``).

How a request is sent is a *transport*: a function ``(url, params, timeout)
-> (http_status, body_text)``. The default uses ``urllib`` with a 180 s
timeout; subclasses of ``AttemptApiSource`` may supply another. The client
key never appears in error messages.

Usage::

    spark.dataSource.register(AttemptApiSource)
    responses = (spark.read.format("attempt_api")
                 .option("url", url).option("clients", "north-campus,partner-lab")
                 .option("client_key", key)
                 .option("start_date", "2025-10-01").option("end_date", "2025-10-01")
                 .load())
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 180

SCHEMA = (
    "request_id bigint, client string, window_start string, window_end string, "
    "requested_at timestamp_ntz, http_status int, body string"
)


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def day_window(day: _dt.date) -> tuple[str, str]:
    return f"{day:%Y-%m-%d} 00:00:00.000000", f"{day:%Y-%m-%d} 23:59:59.999999"


def request_number(client: str, day: _dt.date) -> int:
    """The ``request_id`` of a window: the same whenever it is requested, so that a
    repeated run replaces what it wrote before."""
    return int.from_bytes(hashlib.sha256(f"{day}|{client}".encode()).digest()[:8], "big") >> 1


class WindowPartition(InputPartition):
    def __init__(self, request_id: int, client: str, day: _dt.date):
        super().__init__(request_id)
        self.request_id = request_id
        self.client = client
        self.day = day


class AttemptApiReader(DataSourceReader):
    def __init__(self, options: dict, transport):
        self.url = options.get("url", "")
        self.clients = [c.strip() for c in options.get("clients", "").split(",") if c.strip()]
        self.client_key = options.get("client_key", "")
        self.start = _dt.date.fromisoformat(options["start_date"])
        self.end = _dt.date.fromisoformat(options.get("end_date", options["start_date"]))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self.transport = transport
        if not (self.url and self.clients and self.client_key):
            raise ValueError("options url, clients and client_key must all be set")

    def partitions(self):
        days = [self.start + _dt.timedelta(days=i) for i in range((self.end - self.start).days + 1)]
        return [WindowPartition(request_number(client, day), client, day) for client in self.clients for day in days]

    def read(self, partition: WindowPartition):
        start, end = day_window(partition.day)
        params = {"client": partition.client, "client_key": self.client_key, "start": start, "end": end}
        requested_at = _dt.datetime.now()
        try:
            status, body = self.transport(self.url, params, self.timeout)
        except Exception as err:
            message = str(err)
            for form in (self.client_key, urllib.parse.quote_plus(self.client_key), urllib.parse.quote(self.client_key)):
                message = message.replace(form, "***")
            raise RuntimeError(f"request for {partition.client} {start} failed: {message}") from None
        yield (partition.request_id, partition.client, start, end, requested_at, status, body)


class AttemptApiSource(DataSource):
    """Data source ``attempt_api``: one API request per (client, day)."""

    transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls):
        return "attempt_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return AttemptApiReader(self.options, type(self).transport)
