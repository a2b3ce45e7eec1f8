"""Dashboard metrics over the deduplicated attempts table.

Every metric accepts the table (or any frame with its columns), so the
optional date range of ``date_filter`` can be applied first; filters on
``dt`` prune the table's partitions. Distinct counts are exact; estimates
come from the stored summaries of ``plans.activity``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attemptlake.functions.rates import share_pct
from attemptlake.schema import VERDICT_FALSE_LABEL, VERDICT_TRUE_LABEL


def date_filter(attempts: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Rows whose dt lies in the inclusive range; an unset bound does not filter."""
    out = attempts
    if start is not None:
        out = out.where(F.col("dt") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("dt") <= F.lit(end))
    return out


def dau(attempts: DataFrame) -> DataFrame:
    """Distinct students per day, by day."""
    return attempts.groupBy("dt").agg(F.count_distinct("user_id").alias("dau")).orderBy("dt")


def attempts_count(attempts: DataFrame) -> DataFrame:
    """Attempts per day, by day."""
    return attempts.groupBy("dt").agg(F.count(F.lit(1)).alias("attempt_cnt")).orderBy("dt")


def attempt_type_distribution(attempts: DataFrame) -> DataFrame:
    """Attempts per type, largest first."""
    return (
        attempts.groupBy("attempt_type")
        .agg(F.count(F.lit(1)).alias("attempt_type_cnt"))
        .orderBy(F.desc("attempt_type_cnt"), "attempt_type")
    )


def _verdict_label():
    return F.when(F.col("is_correct"), F.lit(VERDICT_TRUE_LABEL)).otherwise(F.lit(VERDICT_FALSE_LABEL))


def success_rate(attempts: DataFrame) -> DataFrame:
    """Counts (not rates) of graded attempts per labelled verdict, largest first."""
    return (
        attempts.where(F.col("is_correct").isNotNull())
        .groupBy(_verdict_label().alias("is_success"))
        .agg(F.count(F.lit(1)).alias("success_cnt"))
        .orderBy(F.desc("success_cnt"), "is_success")
    )


def dau_vs_attempts(attempts: DataFrame) -> DataFrame:
    """Per day: distinct students and attempts, ordered by the former."""
    return (
        attempts.groupBy("dt")
        .agg(F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("attempt_cnt"))
        .orderBy("dau", "dt")
    )


def _with_share(counts: DataFrame, count_col: str) -> DataFrame:
    # The frame holds one row per category (two at most), so a window over
    # all of it is a one-task step over a handful of rows.
    total = F.sum(count_col).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share_pct", share_pct(F.col(count_col), total))


def type_share(attempts: DataFrame) -> DataFrame:
    """Share of attempts per type, in percent of all attempts."""
    counts = attempts.groupBy("attempt_type").agg(F.count(F.lit(1)).alias("attempt_type_cnt"))
    return _with_share(counts, "attempt_type_cnt").orderBy(F.desc("attempt_type_cnt"), "attempt_type")


def verdict_share(attempts: DataFrame) -> DataFrame:
    """Share of correct and incorrect verdicts among graded attempts, in percent."""
    counts = (
        attempts.where(F.col("is_correct").isNotNull())
        .groupBy(_verdict_label().alias("is_success"))
        .agg(F.count(F.lit(1)).alias("success_cnt"))
    )
    return _with_share(counts, "success_cnt").orderBy(F.desc("success_cnt"), "is_success")


def weekday_profile(attempts: DataFrame) -> DataFrame:
    """Mean daily students and attempts per weekday (1 = Monday .. 7 = Sunday),
    over days with attempts."""
    per_day = attempts.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("attempt_cnt")
    )
    return (
        per_day.groupBy((F.weekday("dt") + 1).cast("int").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg(F.col("dau").cast("double")).alias("avg_dau"),
            F.avg(F.col("attempt_cnt").cast("double")).alias("avg_attempts"),
        )
        .orderBy("weekday")
    )


def _per_day(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("dt").agg(
        F.count_distinct("user_id").cast("double").alias("x"), F.count(F.lit(1)).cast("double").alias("y")
    )


def dau_attempts_correlation(attempts: DataFrame) -> DataFrame:
    """Sample Pearson correlation of daily students and attempts across days;
    null with fewer than two days or a constant series."""
    d = _per_day(attempts)
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return d.agg(F.count(F.lit(1)).alias("n_days"), r.alias("pearson_r"))


def dau_attempts_regression(attempts: DataFrame) -> DataFrame:
    """Least-squares line attempt_cnt = intercept + slope * dau across days,
    with its coefficient of determination."""
    d = _per_day(attempts)
    stats = d.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("x", "y").alias("cxy"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    fitted = F.col("vx") > 0
    return stats.select(
        "n_days",
        F.when(fitted, slope).alias("slope"),
        F.when(fitted, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fitted & (F.col("vy") > 0), F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))).alias("r2"),
    )


def hot_students(attempts: DataFrame, min_share_pct: float = 5.0) -> DataFrame:
    """Per day, students holding at least ``min_share_pct`` percent of the
    day's attempts (automated probe accounts, load tests), largest first.

    Counts are aggregated per (day, student) with partial aggregation before
    the shuffle, so a student with a large share is one pre-summed row per
    task; the per-day totals are then one row per day."""
    per_user = attempts.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("attempt_cnt"))
    per_day = per_user.groupBy("dt").agg(F.sum("attempt_cnt").alias("_day_total"))
    out = per_user.join(per_day, "dt").withColumn("share_pct", share_pct(F.col("attempt_cnt"), F.col("_day_total")))
    return (
        out.where(F.col("share_pct") >= F.lit(min_share_pct))
        .select("dt", "user_id", "attempt_cnt", "share_pct")
        .orderBy("dt", F.desc("attempt_cnt"), "user_id")
    )
