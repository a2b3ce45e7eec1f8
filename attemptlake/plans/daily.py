"""The daily job: extract yesterday's batch, validate, quarantine, load, report, summarise.

Order of writes, each one safe to repeat:

1. quarantine rows of the batch      (replaces the batch's partition)
2. the run summary row               (replaces the batch's partition)
3. constraint check                  (a failure raises here; nothing else is written)
4. new attempts appended             (the table is the duplicate memory)
5. the batch's daily report rows     (replaces the batch's partition)

A job stopped anywhere and run again for the same date therefore leaves the
table, report and summary as one clean run would.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attemptlake.operators.constraints import check_constraints
from attemptlake.operators.report import daily_report
from attemptlake.operators.validate import annotated, run_summary, valid_rows
from attemptlake.plans.load import append_new, appended_rows, held, write_partitions, write_quarantine, write_report
from attemptlake.sources.feed import extract_window, window_for


class ConstraintViolation(RuntimeError):
    """A batch broke the attempts table's column rules; nothing was loaded."""


@dataclass
class DailyPaths:
    """Where the daily job writes."""

    table: str
    quarantine: str
    report: str
    summary: str


def daily_load(
    spark: SparkSession,
    feed: DataFrame,
    run_date: _dt.date,
    paths: DailyPaths,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the daily job for ``run_date`` (loads the previous day's batch).

    Returns the attempts appended by this run. ``on_stage`` is called with the
    name of each completed stage, for progress reporting.
    """
    stage = on_stage or (lambda _name: None)
    day, _, _ = window_for(run_date)
    batch = extract_window(feed, run_date).select("batch_date", "seq", "payload")
    ann = held(annotated(batch))
    try:
        write_quarantine(ann, paths.quarantine, days=[day])
        stage("quarantine")
        write_partitions(run_summary(ann), paths.summary, "batch_date", days=[day])
        stage("summary")
        valid = valid_rows(ann)
        broken = [r for r in check_constraints(valid).collect() if not r.passes]
        if broken:
            raise ConstraintViolation(
                f"batch {broken[0].batch_date} breaks the table rules: "
                + ", ".join(f"{k}={v}" for k, v in broken[0].asDict().items() if k not in ("batch_date", "passes") and v)
            )
        result = append_new(spark, valid, paths.table)
        stage("load")
        write_report(daily_report(valid), paths.report, days=[day])
        stage("report")
        return appended_rows(spark, paths.table, result)
    finally:
        ann.unpersist()


def run_failures(responses: DataFrame, valid: DataFrame) -> DataFrame:
    """Per batch day: would the daily job abort, and why.

    ``failed_fetches`` counts the day's API responses that are HTTP errors or
    not a JSON array; ``too_long_user_id`` counts valid records breaking the
    table's length rule. Either one aborts the run. One row per day present
    in the responses or in the valid records."""
    from pyspark.sql import functions as F

    from attemptlake.sources.responses import fetch_failures

    fetch = fetch_failures(responses).groupBy(
        F.to_date(F.substring("window_start", 1, 10)).alias("batch_date")
    ).agg(F.count(F.lit(1)).alias("failed_fetches"))
    checks = check_constraints(valid).select("batch_date", "too_long_user_id", "passes")
    days = responses.select(F.to_date(F.substring("window_start", 1, 10)).alias("batch_date")).union(
        valid.select("batch_date")
    ).distinct()
    out = days.join(fetch, "batch_date", "left").join(checks, "batch_date", "left")
    failed = F.coalesce(F.col("failed_fetches"), F.lit(0)).cast("bigint")
    long_ids = F.coalesce(F.col("too_long_user_id"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_date",
        failed.alias("failed_fetches"),
        long_ids.alias("too_long_user_id"),
        ((failed > 0) | ~F.coalesce(F.col("passes"), F.lit(True))).alias("aborts"),
    )
