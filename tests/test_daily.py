"""The daily job: stage order, rerun safety and failure behaviour."""

import datetime as dt
import json

import pytest

from attemptlake.plans.daily import ConstraintViolation, DailyPaths, daily_load
from attemptlake.plans.load import init_table
from attemptlake.schema import ATTEMPTS
from attemptlake.sources.feed import attempts_table


def payload(user, day=1, verdict=1):
    # Made-up attempt records for the test.
    return json.dumps({"lti_user_id": user, "attempt_type": "submit", "is_correct": verdict,
                       "created_at": f"2024-01-{day:02d} 10:00:00.5", "passback_params": "{}"})


def feed(spark, rows):
    return spark.createDataFrame([(b, s, p, None) for b, s, p in rows],
                                 "batch_date date, seq bigint, payload string, fetched_at timestamp_ntz")


def paths(root):
    return DailyPaths(f"{root}/attempts", f"{root}/quarantine", f"{root}/report", f"{root}/summary")


class Stop(Exception):
    pass


def test_rerun_after_stop_looks_like_one_run(spark, scratch):
    day = dt.date(2024, 1, 2)
    f = feed(spark, [(day, 1, payload("a", 2)), (day, 2, payload("a", 2, verdict=0)),
                     (day, 3, payload("b", 1)), (day, 4, "null")])
    p = paths(scratch)
    init_table(spark.createDataFrame([], ATTEMPTS), p.table)

    def stop_after_load(stage):
        if stage == "load":
            raise Stop()

    with pytest.raises(Stop):
        daily_load(spark, f, dt.date(2024, 1, 3), p, on_stage=stop_after_load)
    again = daily_load(spark, f, dt.date(2024, 1, 3), p)
    assert again.count() == 0
    table = attempts_table(spark, p.table).collect()
    assert sorted((r.user_id, r.is_correct) for r in table) == [("a", True), ("b", True)]
    report = spark.read.parquet(p.report).collect()
    assert sorted(r.created_at for r in report) == ["2024-01-01", "2024-01-02"]
    summary = spark.read.parquet(p.summary).collect()
    assert [(r.received, r.processed, r.skipped) for r in summary] == [(4, 3, 1)]
    assert spark.read.parquet(p.quarantine).count() == 1


def test_violation_raises_after_quarantine_and_summary(spark, scratch):
    day = dt.date(2024, 1, 5)
    f = feed(spark, [(day, 1, payload("x" * 33, 5)), (day, 2, payload("ok", 5)), (day, 3, "5")])
    p = paths(scratch)
    with pytest.raises(ConstraintViolation):
        daily_load(spark, f, dt.date(2024, 1, 6), p)
    assert attempts_table(spark, p.table).count() == 0
    assert spark.read.parquet(p.quarantine).count() == 1
    assert spark.read.parquet(p.summary).first().received == 3


def test_empty_day_is_not_an_error(spark, scratch):
    f = feed(spark, [(dt.date(2024, 1, 1), 1, payload("a"))])
    out = daily_load(spark, f, dt.date(2024, 3, 1), paths(scratch))
    assert out.count() == 0


def test_corrected_refetch_replaces_quarantine_and_report(spark, scratch):
    day, p = dt.date(2024, 1, 2), paths(scratch)
    daily_load(spark, feed(spark, [(day, 1, payload("a", 2)), (day, 2, "null")]), dt.date(2024, 1, 3), p)
    assert spark.read.parquet(p.quarantine).count() == 1
    daily_load(spark, feed(spark, [(day, 1, payload("a", 2))]), dt.date(2024, 1, 3), p)
    assert spark.read.parquet(p.quarantine).count() == 0
    daily_load(spark, feed(spark, [(day, 1, "null")]), dt.date(2024, 1, 3), p)
    assert spark.read.parquet(p.report).count() == 0
