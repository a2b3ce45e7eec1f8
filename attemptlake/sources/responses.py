"""Whole API responses: decoding bodies into records, and failed fetches.

A response body is normally a JSON array of records. It is split into VARIANTs,
one for each element, and exploded with positions, so each element keeps its
1-based place in the array (its ``seq``) and its JSON kind. A body may be as long
as a column value can be; only a single record is limited, to 128 MiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptlake.functions.json_kinds import with_json_array


def _parsed(responses: DataFrame) -> DataFrame:
    ok = F.col("http_status").between(200, 299)
    df = responses.withColumn("_body_text", F.when(ok, F.col("body")))
    df = with_json_array(df, "_body_text", "_elements").drop("_body_text")
    failure = F.when(~ok, "http_error").when(F.col("_elements").isNull(), "not_json_array")
    return df.withColumn("failure", failure)


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Responses that would abort a daily run: HTTP errors, and 2xx bodies that
    are null, empty, not JSON as a whole, or JSON but not an array."""
    return _parsed(responses).where(F.col("failure").isNotNull()).select(
        "request_id", "client", "window_start", "http_status", "failure"
    )


def decode_elements(responses: DataFrame) -> DataFrame:
    """One row per array element of each successful response: request_id,
    client, batch_date (the date in window_start), seq (1-based position) and
    ``record``, the element as a VARIANT. Retries are kept apart."""
    ok = _parsed(responses).where(F.col("failure").isNull())
    return ok.select(
        "request_id",
        "client",
        F.to_date(F.substring("window_start", 1, 10)).alias("batch_date"),
        F.posexplode("_elements").alias("_pos", "record"),
    ).select("request_id", "client", "batch_date", (F.col("_pos") + 1).cast("bigint").alias("seq"), "record")


def decode_runs(responses: DataFrame) -> DataFrame:
    """The elements of every response, and one row for each response without any.

    Beside the columns of ``decode_elements`` there are ``requested_at`` and
    ``failure``. A failed response and an empty array have a null ``seq`` and
    ``record``, so each body is parsed once for both its outcome and its records."""
    return _parsed(responses).select(
        "request_id",
        "client",
        F.to_date(F.substring("window_start", 1, 10)).alias("batch_date"),
        "requested_at",
        "failure",
        F.posexplode_outer("_elements").alias("_pos", "record"),
    ).select("*", (F.col("_pos") + 1).cast("bigint").alias("seq")).drop("_pos")


def decode_payload(responses: DataFrame) -> DataFrame:
    """Decoded elements with each element's JSON text as ``payload``."""
    return decode_elements(responses).select(
        "request_id", "client", "batch_date", "seq", F.to_json("record").alias("payload")
    )
