"""The landed feed and the attempts table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.schema import ATTEMPTS, FEED, LANDED, RESPONSES, TABLE_COLUMNS


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute a scan over all task slots when it has fewer input
    splits than slots (a few large files, e.g. one row group each).

    Validation is CPU-bound per record, so a one-split scan would run it on
    one core. Large inputs already have a split per block and are returned
    as they are, without an extra shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed (batch_date, seq, payload, fetched_at) with its fixed schema."""
    return spread(spark.read.schema(FEED).parquet(path), "batch_date", "seq")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Whole API responses with their fixed schema."""
    return spread(spark.read.schema(RESPONSES).parquet(path), "request_id")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed records, each with the response and place it came from."""
    return spread(spark.read.schema(LANDED).parquet(path), "landing_id")


def attempts_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the attempts table with its fixed schema.

    The schema is declared, never inferred, so a table that does not exist
    yet reads as zero rows with the same nine columns. When the path is a
    ``dt``-partitioned directory, filters on ``dt`` prune partitions.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], ATTEMPTS)
    return spark.read.schema(ATTEMPTS).parquet(path).select(*TABLE_COLUMNS)


def window_for(run_date: _dt.date) -> tuple[_dt.date, str, str]:
    """The batch day for a run and its request bounds: the previous calendar
    day, from 00:00:00.000000 to 23:59:59.999999 inclusive."""
    day = run_date - _dt.timedelta(days=1)
    return day, f"{day:%Y-%m-%d} 00:00:00.000000", f"{day:%Y-%m-%d} 23:59:59.999999"


def extract_window(feed: DataFrame, run_date: _dt.date) -> DataFrame:
    """Raw records of the day before ``run_date`` with the window bounds that
    were sent to the source. Records are not rechecked against the window."""
    day, start, end = window_for(run_date)
    return feed.where(F.col("batch_date") == F.lit(day)).select(
        "batch_date",
        "seq",
        "payload",
        "fetched_at",
        F.lit(start).alias("window_start"),
        F.lit(end).alias("window_end"),
    )
