"""Refresh every dashboard chart over the attempts table in one run.

The table is scanned once per refresh: the per-day and per-category
aggregates are computed from one persisted projection of the four columns
the charts read, and each chart is written as a small result table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.operators import dashboard as D

CHARTS = {
    "dau": D.dau,
    "dau_dynamics": D.dau,
    "attempts_count": D.attempts_count,
    "attempts_dynamics": D.attempts_count,
    "attempt_type_distribution": D.attempt_type_distribution,
    "success_rate": D.success_rate,
    "dau_vs_attempts": D.dau_vs_attempts,
}


def refresh_dashboard(
    spark: SparkSession,
    attempts: DataFrame,
    out_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """Compute every chart and write each under ``out_dir/<chart>``.

    Returns one row per chart with its row count."""
    narrow = D.date_filter(attempts, start, end).select("dt", "user_id", "attempt_type", "is_correct")
    narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, chart in CHARTS.items():
            path = f"{out_dir}/{name}"
            chart(narrow).coalesce(1).write.mode("overwrite").parquet(path)
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        narrow.unpersist()
    return spark.createDataFrame(counts, "chart string, rows bigint").select(
        "chart", F.col("rows").alias("row_cnt")
    )


def refresh_from_table(
    spark: SparkSession,
    table_path: str,
    out_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """Refresh every chart from the written attempts table; a date range
    prunes the table's ``dt`` partitions."""
    from attemptlake.sources.feed import attempts_table

    return refresh_dashboard(spark, attempts_table(spark, table_path), out_dir, start, end)
