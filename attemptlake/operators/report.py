"""The daily statistics report of each batch.

Input is the validated batch *before* deduplication, so repeated records
count each time. Each batch is its own report; ``day`` is the date of
created_at. All counts come from one fused aggregate with one exact distinct
count, planned as partial aggregates on (batch, day, user) first, so a busy
day or a hot student is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attemptlake.functions.rates import success_rate

#: Columns that tell batches apart. Other loads, such as one run per API request, name their own.
BATCH = ("batch_date",)

_COUNTS = ["total_attempts", "unique_users", "successful_attempts", "run_cnt", "submit_cnt"]


def daily_counts(valid: DataFrame, batch: tuple[str, ...] = BATCH) -> DataFrame:
    """Per batch and day with rows: attempts, distinct users, correct
    attempts (runs included), runs and submits."""
    return valid.groupBy(*batch, F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(F.col("is_correct")).alias("successful_attempts"),
        F.count_if(F.col("attempt_type") == "run").alias("run_cnt"),
        F.count_if(F.col("attempt_type") == "submit").alias("submit_cnt"),
    )


def daily_totals(valid: DataFrame) -> DataFrame:
    return daily_counts(valid).select(
        "batch_date", "day", "total_attempts", "unique_users", "successful_attempts"
    )


def daily_type_counts(valid: DataFrame) -> DataFrame:
    return daily_counts(valid).select("batch_date", "day", "run_cnt", "submit_cnt")


def gap_fill(counts: DataFrame, batch: tuple[str, ...] = BATCH) -> DataFrame:
    """Every day from each batch's first to last day, empty days as zeros.

    Each row also stands for the empty days up to the batch's next one, so the
    counts are computed once and never joined with themselves. The window sees
    one row per batch and day."""
    following = F.lead("day").over(Window.partitionBy(*batch).orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    days = counts.withColumn("_until", until)
    days = days.select("*", F.posexplode(F.sequence("day", "_until")).alias("_after", "_day"))
    own = F.col("_after") == 0
    return days.select(
        *batch, F.col("_day").alias("day"),
        *[F.when(own, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in _COUNTS],
    )


def daily_gap_fill(valid: DataFrame) -> DataFrame:
    return gap_fill(daily_counts(valid))


def daily_success_rate(valid: DataFrame) -> DataFrame:
    g = daily_gap_fill(valid)
    return g.select("batch_date", "day", success_rate(F.col("successful_attempts"), F.col("submit_cnt")).alias("success_rate"))


def report_rows(filled: DataFrame, batch: tuple[str, ...] = BATCH) -> DataFrame:
    """Report columns in header order, the day as 'YYYY-MM-DD' text."""
    return filled.select(
        *batch,
        F.col("day").cast("string").alias("created_at"),
        "total_attempts",
        "unique_users",
        "successful_attempts",
        success_rate(F.col("successful_attempts"), F.col("submit_cnt")).alias("success_rate"),
        "run_cnt",
        "submit_cnt",
    )


def daily_report(valid: DataFrame) -> DataFrame:
    """The report of every batch, by batch and ascending day."""
    return report_rows(daily_gap_fill(valid)).orderBy("batch_date", "created_at")
