"""Daily user summaries: small stored sketches that answer for any span of days.

Each day has one row: its number of attempts and a sketch of its distinct users. The
sketches of several days merge into one for the whole span, in which a student counts
once. A refresh after a load renews the summaries of the days that it touched; charts
read the summaries, never the attempts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.plans.load import write_partitions
from attemptlake.sources.feed import attempts_table

SUMMARY = "attempt_cnt bigint, users binary, dt date"
#: A sketch has two to the power of this many registers: 0.8 % standard error in 8 KB.
#: Small numbers of users are exact.
PRECISION = 14


def daily_summaries(attempts: DataFrame) -> DataFrame:
    """The summary row of each day with attempts."""
    return attempts.groupBy("dt").agg(
        F.count(F.lit(1)).alias("attempt_cnt"), F.hll_sketch_agg("user_id", PRECISION).alias("users")
    ).select("attempt_cnt", "users", "dt")


def refresh_summaries(spark: SparkSession, table_path: str, path: str, days: Iterable[_dt.date] | None = None) -> None:
    """Renew the summaries at ``path`` for ``days`` that a load touched, or for all days.

    Only those days' partitions of the table are read. A day that lost all its attempts
    loses its summary."""
    table = attempts_table(spark, table_path)
    days = None if days is None else list(days)
    touched = table if days is None else table.where(F.col("dt").isin(days))
    write_partitions(daily_summaries(touched), path, "dt", days=days or ())


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def approx_dau_vs_attempts(summaries: DataFrame) -> DataFrame:
    """Estimated users and exact attempts per day, by users."""
    users = F.hll_sketch_estimate("users").alias("dau_approx")
    return summaries.select("dt", users, "attempt_cnt").orderBy("dau_approx", "dt")


def approx_dau(summaries: DataFrame) -> DataFrame:
    """Estimated users per day, by day."""
    return approx_dau_vs_attempts(summaries).select("dt", "dau_approx").orderBy("dt")


def approx_total_users(summaries: DataFrame) -> DataFrame:
    """Estimated users over all days, and the exact number of attempts."""
    users = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0))
    return summaries.agg(users.alias("users_approx"), F.coalesce(F.sum("attempt_cnt"), F.lit(0)).alias("attempt_cnt"))


def rolling_active_users(summaries: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated users of the 7 and 30 days that end with each day with attempts.

    A day's sketch joins the windows of the following days: at most 30 small rows for
    each calendar day."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ahead")
    reach = summaries.select("users", "dt", ahead).select("users", "ahead", F.date_add("dt", F.col("ahead")).alias("dt"))
    merged = reach.groupBy("dt").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("users")))).alias(f"users_{n}d") for n in spans
    ])
    return summaries.select("dt").join(merged, "dt")
