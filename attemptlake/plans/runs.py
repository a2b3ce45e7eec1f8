"""The daily job for API responses: each response is one run.

A run fails if its fetch failed, or if one of its valid records breaks a rule of the
attempts table. It then appends nothing, and later runs go on. Whether a run fails
depends on its own response alone. So any number of runs is loaded as one plan, and
a key goes to the earliest good run that holds it, as if they ran one by one in
order of ``requested_at``, then ``request_id``.

Order of writes, each safe to repeat:

1. the runs' quarantined records
2. new attempts, appended to the table   (the table is the duplicate memory)
3. the daily report of each good run
4. the run log: counts, or the failure

Quarantine, report and log are kept by requested day. Loading a run again replaces
its rows there and leaves those of other runs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake import config
from attemptlake.operators.constraints import check_constraints
from attemptlake.operators.dedup import assign_run_ids, keyed
from attemptlake.operators.report import daily_counts, gap_fill, report_rows
from attemptlake.operators.validate import annotate, decode_variant, rejected_rows
from attemptlake.plans.load import append_first, path_exists, write_partitions
from attemptlake.schema import ATTEMPT_COLUMNS
from attemptlake.sources.feed import window_for
from attemptlake.sources.responses import decode_runs

RUN = ("request_id", "batch_date")
#: Failure of a run whose fetch was good but whose records break a table rule.
BROKEN_RULES = "broken_table_rules"


class RunsFailed(RuntimeError):
    """Some of a day's runs failed; those appended nothing."""


@dataclass
class RunPaths:
    """Where the runs write."""

    table: str
    quarantine: str
    report: str
    log: str


def run_log(records: DataFrame) -> DataFrame:
    """One row per run: counts of its records, and its ``failure`` or null.

    ``records`` are annotated elements, with a row for each response without any.
    A run whose fetch failed received nothing."""
    is_record = F.col("seq").isNotNull()
    runs = records.groupBy(*RUN, "client", "requested_at", "failure").agg(
        F.count("seq").alias("received"), F.count_if(is_record & F.col("reason").isNull()).alias("processed")
    )
    checks = check_constraints(records.where(is_record & F.col("reason").isNull()), "request_id")
    broken = checks.where(~F.col("passes")).select("request_id", F.lit(BROKEN_RULES).alias("_broken"))
    return runs.join(broken, "request_id", "left").select(
        *RUN, "client", "requested_at", "received", "processed",
        (F.col("received") - F.col("processed")).alias("skipped"),
        F.coalesce("failure", "_broken").alias("failure"),
    )


def replace_runs(rows: DataFrame, runs: DataFrame, path: str) -> None:
    """Write ``rows`` by requested day, in place of what ``runs`` wrote before."""
    spark = rows.sparkSession
    # One value per calendar day of requests.
    days = [r[0] for r in runs.select("batch_date").distinct().collect()]
    if path_exists(spark, path):
        old = spark.read.schema(rows.schema).parquet(path).where(F.col("batch_date").isin(days))
        rows = rows.unionByName(old.join(runs.select("request_id"), "request_id", "left_anti"))
    # Written aside first, as the folders it reads are about to be replaced.
    aside = config.new_work_dir(spark, "runs")
    rows.write.parquet(aside)
    write_partitions(spark.read.schema(rows.schema).parquet(aside), path, "batch_date", days=days)
    config.remove_work_dir(spark, aside)


def load_runs(spark: SparkSession, responses: DataFrame, paths: RunPaths) -> DataFrame:
    """Run the daily job once for each response; returns the log of these runs.

    ``responses`` has the columns of the API source; ``request_id`` is unique. Running
    it again adds no rows to the table."""
    aside = config.new_work_dir(spark, "run-records")
    found = annotate(decode_variant(decode_runs(responses).withColumn("payload", F.to_json("record")), "record"))
    found.select(*RUN, "client", "requested_at", "failure", "seq", "payload", "reason", "severity", *ATTEMPT_COLUMNS).write.parquet(aside)
    records = spark.read.parquet(aside)
    log = config.write_scratch(run_log(records), "run-log")
    elements = records.where("seq is not null")
    replace_runs(rejected_rows(elements, keys=(*RUN, "seq")), log, paths.quarantine)

    good = log.where("failure is null").select("request_id")
    valid = elements.where("reason is null").join(good, "request_id", "left_semi")
    valid = valid.select(*RUN, "requested_at", "seq", *ATTEMPT_COLUMNS)
    append_first(spark, keyed(valid), paths.table, ("requested_at", "request_id", "seq"), assign_run_ids)

    report = report_rows(gap_fill(daily_counts(valid, RUN), RUN), RUN)
    replace_runs(report, log, paths.report)
    replace_runs(log, log, paths.log)
    config.remove_work_dir(spark, aside)
    return log


def daily_run(spark: SparkSession, source: DataFrame, run_date: _dt.date, paths: RunPaths, landing: str) -> DataFrame:
    """Fetch the day before ``run_date`` from the API, load it and return the log.

    ``source`` is a read of the ``attempt_api`` source. Its responses are first written
    to ``landing`` by requested day, so each request is sent once. Every client's
    response is a run of its own. If any run failed, this raises once the others are
    loaded; the failed ones appended nothing and are in the log."""
    day, start, _ = window_for(run_date)
    own = source.where(F.col("window_start") == start).withColumn("batch_date", F.lit(day))
    write_partitions(own, landing, "batch_date")
    landed = spark.read.schema(own.schema).parquet(landing).where(F.col("batch_date") == F.lit(day))
    log = load_runs(spark, landed.drop("batch_date"), paths)
    failed = log.where("failure is not null")
    if count := failed.count():
        some = ", ".join(f"{r.client}: {r.failure}" for r in failed.orderBy("client").take(10))
        raise RunsFailed(f"{count} of the runs for {day} failed, such as {some}")
    return log
