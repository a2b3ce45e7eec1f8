"""Ready-made jobs over a folder holding the project's tables.

Each function takes ``(spark, source_dir)`` where ``source_dir`` holds
``attempt_feed.parquet``, ``feed_responses.parquet`` and
``stored_attempts.parquet``, and returns a DataFrame. Jobs that write (the
report table, the dashboard charts) place their output in a fresh folder
under the cluster's shared folder (``spark.checkpoint.dir``).

The dashboard and learning jobs read "the attempts table": the stored attempts
with every feed batch loaded onto them in date order. The first such job of a
session loads it (``plans.loaded``); none of them reads the feed itself.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake import config
from attemptlake.operators import constraints as C
from attemptlake.operators import dashboard as D
from attemptlake.operators import dedup as DD
from attemptlake.operators import learning as LN
from attemptlake.operators import reconcile as RC
from attemptlake.operators import report as R
from attemptlake.operators import validate as V
from attemptlake.plans import activity as A
from attemptlake.plans import load as L
from attemptlake.plans import verdicts as VH
from attemptlake.plans.loaded import loaded_attempts
from attemptlake.plans.refresh import refresh_dashboard
from attemptlake.schema import ATTEMPT_COLUMNS, QUARANTINE, REPORT_HEADER, RUN_SUMMARY
from attemptlake.sources import feed as S
from attemptlake.sources import responses as RS


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.read_feed(spark, f"{source_dir}/attempt_feed.parquet")


def stored(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.attempts_table(spark, f"{source_dir}/stored_attempts.parquet")


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.read_responses(spark, f"{source_dir}/feed_responses.parquet")


def valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.validate_attempts(feed(spark, source_dir))


def validated_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid feed rows, validated once and written to the shared folder.

    A load reads them twice (per-batch constraint counts, then the rows), so
    they are materialized rather than recomputed."""
    return config.write_scratch(valid(spark, source_dir), "valid")


def attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attempts table after loading every feed batch onto the stored attempts."""
    return loaded_attempts(spark, f"{source_dir}/attempt_feed.parquet", f"{source_dir}/stored_attempts.parquet")


def summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily user summaries of the attempts table, stored in the shared folder."""
    return config.write_scratch(A.daily_summaries(attempts(spark, source_dir)), "summaries")


def latest_run_date(spark: SparkSession, source_dir: str) -> _dt.date:
    """The run date that loads the newest landed batch (its next day)."""
    last = feed(spark, source_dir).agg(F.max("batch_date")).first()[0]
    return last + _dt.timedelta(days=1)


# --- Sources -----------------------------------------------------------------


def extract_window(spark: SparkSession, source_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    run_date = run_date or latest_run_date(spark, source_dir)
    return S.extract_window(feed(spark, source_dir), run_date)


def attempts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir)


def decode_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return RS.decode_payload(responses(spark, source_dir))


def fetch_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return RS.fetch_failures(responses(spark, source_dir))


def validate_responses(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid attempts decoded from whole responses (request_id, batch_date, seq
    first); invalid elements are written to a quarantine with their reason.

    The annotated elements are written once, and both outputs read them."""
    keys = ("request_id", "batch_date", "seq")
    elements = RS.decode_elements(responses(spark, source_dir)).withColumn("payload", F.to_json("record"))
    ann = V.annotate(V.decode_variant(elements, "record"))
    ann = config.write_scratch(ann.select(*keys, "payload", "reason", "severity", *ATTEMPT_COLUMNS), "responses")
    quarantine = quarantine_path or config.new_work_dir(spark, "response-quarantine")
    L.write_partitions(V.rejected_rows(ann, keys=keys), quarantine, "batch_date")
    return V.valid_rows(ann, keys=keys)


def rejected_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rows of invalid response elements with their reason."""
    elements = RS.decode_elements(responses(spark, source_dir)).withColumn("payload", F.to_json("record"))
    ann = V.annotate(V.decode_variant(elements, "record"))
    return V.rejected_rows(ann, keys=("request_id", "batch_date", "seq"))


# --- Validation --------------------------------------------------------------


def extract_fields(spark, source_dir):
    return V.extract_fields(feed(spark, source_dir))


def check_required(spark, source_dir):
    return V.check_required(feed(spark, source_dir))


def check_user_id(spark, source_dir):
    return V.check_user_id(feed(spark, source_dir))


def normalize_is_correct(spark, source_dir):
    return V.normalize_is_correct(feed(spark, source_dir))


def check_attempt_type(spark, source_dir):
    return V.check_attempt_type(feed(spark, source_dir))


def parse_created_at(spark, source_dir):
    return V.parse_created_at(feed(spark, source_dir))


def parse_passback(spark, source_dir):
    return V.parse_passback_reason(feed(spark, source_dir))


def passback_fields(spark, source_dir):
    return V.passback_fields(feed(spark, source_dir))


def validate_attempts(spark, source_dir):
    return valid(spark, source_dir)


def rejected_records(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the quarantine table (partitioned by batch_date) and return its rows."""
    path = quarantine_path or config.new_work_dir(spark, "quarantine")
    L.write_quarantine(V.annotated(feed(spark, source_dir)), path)
    return spark.read.schema(QUARANTINE).parquet(path).select(*QUARANTINE.names)


def rejection_counts(spark, source_dir):
    return V.rejection_counts(V.annotated(feed(spark, source_dir)))


def run_summary(spark: SparkSession, source_dir: str, summary_path: str | None = None) -> DataFrame:
    """Write one summary row per batch (replacing earlier ones) and return them."""
    path = summary_path or config.new_work_dir(spark, "summary")
    L.write_partitions(V.run_summary(V.annotated(feed(spark, source_dir))), path, "batch_date")
    return spark.read.schema(RUN_SUMMARY).parquet(path).select(*RUN_SUMMARY.names)


def out_of_window_records(spark, source_dir):
    return V.out_of_window_records(valid(spark, source_dir))


def check_constraints(spark, source_dir):
    return C.check_constraints(valid(spark, source_dir))


# --- Deduplication and ids ----------------------------------------------------


def dedup_first_wins(spark, source_dir):
    return DD.dedup_first_wins(valid(spark, source_dir))


def new_attempts(spark, source_dir):
    return DD.new_attempts(valid(spark, source_dir), stored(spark, source_dir))


def assign_ids(spark, source_dir):
    table = stored(spark, source_dir)
    first = DD.first_per_key(DD.keyed(validated_table(spark, source_dir)), normalized=True)
    rows = DD.assign_ids(DD.drop_stored(first, table), DD.max_id(table))
    return rows.select("id", "batch_date", "seq", "user_id", "attempt_type", "created_at")


def load_counts(spark, source_dir):
    return L.load_counts(validated_table(spark, source_dir), feed(spark, source_dir), stored(spark, source_dir))


def daily_run_failures(spark, source_dir):
    from attemptlake.plans.daily import run_failures

    return run_failures(responses(spark, source_dir), valid(spark, source_dir))


def redelivered_attempts(spark, source_dir):
    return L.redelivered_attempts(validated_table(spark, source_dir), stored(spark, source_dir))


# --- Daily report --------------------------------------------------------------


def daily_totals(spark, source_dir):
    return R.daily_totals(valid(spark, source_dir))


def daily_type_counts(spark, source_dir):
    return R.daily_type_counts(valid(spark, source_dir))


def daily_counts(spark, source_dir):
    return R.daily_counts(valid(spark, source_dir))


def daily_gap_fill(spark, source_dir):
    return R.daily_gap_fill(valid(spark, source_dir))


def daily_success_rate(spark, source_dir):
    return R.daily_success_rate(valid(spark, source_dir))


def daily_report(spark, source_dir):
    return R.daily_report(valid(spark, source_dir))


def report_append(spark: SparkSession, source_dir: str, report_path: str | None = None) -> DataFrame:
    """Append every batch's report rows to a report table and return its rows
    under the fixed header."""
    path = report_path or config.new_work_dir(spark, "report")
    L.write_report(R.daily_report(valid(spark, source_dir)), path)
    return L.read_report(spark, path).select(*REPORT_HEADER)


# --- Dashboard -------------------------------------------------------------------


def date_filter(spark, source_dir, start: _dt.date | None = None, end: _dt.date | None = None):
    return D.date_filter(attempts(spark, source_dir), start, end)


def dau(spark, source_dir):
    return D.dau(attempts(spark, source_dir))


def attempts_count(spark, source_dir):
    return D.attempts_count(attempts(spark, source_dir))


def attempt_type_distribution(spark, source_dir):
    return D.attempt_type_distribution(attempts(spark, source_dir))


def success_rate(spark, source_dir):
    return D.success_rate(attempts(spark, source_dir))


def dau_vs_attempts(spark, source_dir):
    return D.dau_vs_attempts(attempts(spark, source_dir))


def type_share(spark, source_dir):
    return D.type_share(attempts(spark, source_dir))


def verdict_share(spark, source_dir):
    return D.verdict_share(attempts(spark, source_dir))


def weekday_profile(spark, source_dir):
    return D.weekday_profile(attempts(spark, source_dir))


def dau_attempts_correlation(spark, source_dir):
    return D.dau_attempts_correlation(attempts(spark, source_dir))


def dau_attempts_regression(spark, source_dir):
    return D.dau_attempts_regression(attempts(spark, source_dir))


def hot_students(spark, source_dir):
    return D.hot_students(attempts(spark, source_dir))


def approx_dau(spark, source_dir):
    return A.approx_dau(summaries(spark, source_dir))


def approx_total_users(spark, source_dir):
    return A.approx_total_users(summaries(spark, source_dir))


def approx_dau_vs_attempts(spark, source_dir):
    return A.approx_dau_vs_attempts(summaries(spark, source_dir))


def rolling_active_users(spark, source_dir):
    return A.rolling_active_users(summaries(spark, source_dir))


def dashboard_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or config.new_work_dir(spark, "dashboard")
    return refresh_dashboard(spark, attempts(spark, source_dir), out)


# --- Learning ----------------------------------------------------------------------


def block_difficulty(spark, source_dir):
    return LN.block_difficulty(attempts(spark, source_dir))


def trial_run_effect(spark, source_dir):
    return LN.trial_run_effect(attempts(spark, source_dir))


def weekly_retention(spark, source_dir):
    return LN.weekly_retention(attempts(spark, source_dir))


def course_completion(spark, source_dir):
    return LN.course_completion(attempts(spark, source_dir))


# --- Reconciliation ------------------------------------------------------------------


def landing_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    elements = config.write_scratch(RS.decode_runs(responses(spark, source_dir)).select("request_id", "batch_date", "seq", "record"), "elements")
    return RC.landing_lineage(elements, S.read_landed(spark, f"{source_dir}/landed_records.parquet"))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.report_reconciliation(validated_table(spark, source_dir), stored(spark, source_dir), attempts(spark, source_dir))


def verdict_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Every verdict sent for an attempt, in order, kept in a history table."""
    path = history_path or config.new_work_dir(spark, "verdict-history")
    VH.start_history(spark, path, stored(spark, source_dir))
    VH.record_verdicts(spark, path, validated_table(spark, source_dir))
    return VH.read_history(spark, path).drop("last_batch", "dt")
