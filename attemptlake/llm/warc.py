"""Write web pages as WARC archives and assemble captures from them.

A capture is up to three records: the request, the response (or a revisit, if an
equal payload was archived before) and metadata. Request and metadata name the
response in ``WARC-Concurrent-To``; joining on it puts a capture together again.

Archives are written by Spark's text writer, one record per value, and read back
whole, file by file, with the lengths that the records state.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.config import new_work_dir

#: Payloads from this size on are stored once.
SHARED_FROM = 100
#: Records in one archive file, at most.
FILE_RECORDS = 2_000
DATE = "2025-01-01T00:00:00Z"
CRLF = "\r\n"

RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, head string, payload binary"


def record_id(kind: str, page: Column) -> Column:
    """A record's identifier, always the same for the same page.

    ``page`` has ``page_id``, ``digest`` and ``url_hash``, so versions of a page
    that share its id have records of their own."""
    parts = (F.coalesce(page[c].cast("string"), F.lit("")) for c in ("page_id", "digest", "url_hash"))
    h = F.md5(F.concat_ws(":", F.lit(kind), *parts).cast("binary"))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing blank lines, which separate the values."""
    lines = [F.lit("WARC/1.1")]
    for name, value in fields.items():
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.concat(F.lit(f"{name}: "), value))
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null html is an empty payload, a null url an empty address; line breaks in an
    address become spaces. Of equal payloads of at least ``SHARED_FROM`` bytes the
    smallest ``page_id`` is the response and the others revisit it. Rows that repeat
    a ``page_id`` are archived as captures of their own, and so are rows without
    one; the metadata of those name no page."""
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("bytes", F.octet_length("html"))
    # Pages without an id come last in this order.
    pages = pages.withColumn("page", F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "digest", F.xxhash64("url").alias("url_hash")))
    slim = pages.where(F.col("bytes") >= SHARED_FROM).select("page", "digest")
    first = slim.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = slim.join(first, "digest").where("page > first").select(F.col("page").alias("again"), "first").distinct()
    pages = pages.join(again, F.col("page").eqNullSafe(F.col("again")), "left")

    page, first_id = F.col("page"), F.col("first.page_id")
    own, repeated = record_id("response", page), F.col("first").isNotNull()
    common = {"WARC-Date": DATE, "WARC-Target-URI": F.col("url")}
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": record_id("request", page), "WARC-Concurrent-To": own, **common,
         "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(CRLF * 2)
    )
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")), "Content-Type": "application/http; msgtype=response"}
    response = _record({"WARC-Type": "response", "WARC-Record-ID": own, **common, **digest}, F.concat(head, F.col("html")))
    revisit = _record(
        {"WARC-Type": "revisit", "WARC-Record-ID": own, **common, **digest, "WARC-Refers-To": record_id("response", F.col("first")),
         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
        head,
    )
    # A null id leaves out its line.
    about = F.concat_ws(
        CRLF, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("first-page-id: "), first_id.cast("string"))
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", page), "WARC-Concurrent-To": own, **common,
         "Content-Type": "application/warc-fields"},
        about,
    )
    records = pages.select(F.explode(F.array(request, F.when(repeated, revisit).otherwise(response), metadata)).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * (len(names) - 1) + [pa.binary()]
    for batch in batches:
        for content in batch["content"]:
            data, at, rows, held = gzip.decompress(content.as_py()), 0, [], 0
            while (at := data.find(b"WARC/", at)) >= 0:
                end = data.index(b"\r\n\r\n", at)
                fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(CRLF)[1:])
                block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
                at = end + 4 + len(block)
                head, _, payload = block.partition(b"\r\n\r\n") if "http" in fields["Content-Type"] else (block, b"", b"")
                get = fields.get
                rows.append((get("WARC-Record-ID"), get("WARC-Type"), get("WARC-Concurrent-To"), get("WARC-Refers-To"),
                             get("WARC-Target-URI"), get("WARC-Payload-Digest"), head.decode(), payload))
                held += len(payload)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, in the columns of ``RECORD``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` and ``metadata``.

    A response or revisit without a request or metadata keeps a null there;
    requests and metadata whose response is missing belong to no capture."""
    about = records.where("type in ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("of"))
    about = about.agg(
        *(F.min(F.when(F.col("type") == t, F.struct("record_id", "uri", "head"))).alias(t) for t in ("request", "metadata"))
    )
    response = records.where("type in ('response', 'revisit')").select(
        "record_id", F.struct("record_id", "type", "refers_to", "uri", "digest", "head", "payload").alias("response")
    )
    return response.join(about, F.col("record_id") == F.col("of"), "left").select("request", "response", "metadata")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all ``pages`` as archives, read them back, and describe each capture."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path))
    kind, payload = F.col("response.type"), F.col("response.payload")
    stored = kind == "response"
    return captures.select(
        F.regexp_extract("metadata.head", r"(?m)^page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.when(stored, F.octet_length(payload)).otherwise(F.regexp_extract("response.head", r"Content-Length: (\d+)", 1).cast("int")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2(payload, 256)).otherwise(F.substring_index("response.digest", ":", -1)).alias("payload_digest"),
        kind.alias("record_type"),
        F.when(~stored, F.regexp_extract("metadata.head", r"(?m)^first-page-id: (-?\d+)", 1).try_cast("long")).alias("refers_to"),
    )
