"""Daily report: gaps, rates, rounding and day boundaries, on built rows."""

import datetime as dt

import pytest

from attemptlake.operators import report as R
from attemptlake.operators.validate import validate_attempts
from attemptlake.schema import VALID

B = dt.date(2024, 1, 5)


def valid_df(spark, rows):
    # Made-up validated attempts: (user, type, verdict, timestamp).
    full = [(B, i + 1, u, None, None, None, v, t, ts) for i, (u, t, v, ts) in enumerate(rows)]
    return spark.createDataFrame(full, VALID)


def ts(day, h=10, us=0):
    return dt.datetime(2024, 1, day, h, 0, 0, us)


def test_gap_day_is_zero_and_sorted(spark):
    rows = [("a", "run", None, ts(1)), ("b", "submit", True, ts(3))]
    out = R.daily_report(valid_df(spark, rows)).collect()
    assert [r.created_at for r in out] == ["2024-01-01", "2024-01-02", "2024-01-03"]
    mid = out[1]
    assert (mid.total_attempts, mid.unique_users, mid.successful_attempts, mid.success_rate,
            mid.run_cnt, mid.submit_cnt) == (0, 0, 0, 0.0, 0, 0)


@pytest.mark.parametrize(
    "correct,submits,extra_correct_runs,expected",
    [(1, 32, 0, 3.12), (23, 4000, 0, 0.57), (1, 1, 1, 200.0), (0, 0, 0, 0.0)],
)
def test_success_rate(spark, correct, submits, extra_correct_runs, expected):
    rows = [(f"u{i}", "submit", i < correct, ts(1, us=i)) for i in range(submits)]
    rows += [(f"r{i}", "run", True, ts(1, us=i)) for i in range(extra_correct_runs)]
    if not rows:
        rows = [("x", "run", None, ts(1))]
    out = R.daily_report(valid_df(spark, rows)).first()
    assert out.success_rate == expected


def test_ungraded_submit_counts_in_denominator(spark):
    rows = [("a", "submit", True, ts(1)), ("b", "submit", None, ts(1, us=1))]
    assert R.daily_report(valid_df(spark, rows)).first().success_rate == 50.0


def test_day_boundary_and_repeats(spark):
    rows = [("a", "run", None, dt.datetime(2024, 1, 1, 23, 59, 59, 999999)),
            ("a", "run", None, dt.datetime(2024, 1, 2, 0, 0, 0, 0)),
            ("a", "run", None, dt.datetime(2024, 1, 2, 0, 0, 0, 0)),
            ("A", "run", None, dt.datetime(2024, 1, 2, 0, 0, 0, 1))]
    out = R.daily_report(valid_df(spark, rows)).collect()
    assert [(r.created_at, r.total_attempts, r.unique_users) for r in out] == [
        ("2024-01-01", 1, 1), ("2024-01-02", 3, 2)]


def test_type_counts_add_up(spark, data_dir):
    from attemptlake.operators.validate import validate_attempts
    from attemptlake.sources.feed import read_feed

    valid = validate_attempts(read_feed(spark, f"{data_dir}/odd/attempt_feed.parquet"))
    counts = R.daily_counts(valid)
    assert counts.where("run_cnt + submit_cnt != total_attempts").count() == 0
    filled = R.daily_gap_fill(valid)
    per_batch = filled.groupBy("batch_date").agg({"day": "count", "total_attempts": "sum"}).collect()
    span = {r.batch_date: r for r in counts.groupBy("batch_date").agg({"day": "min"}).collect()}
    assert len(per_batch) == len(span)
    assert filled.agg({"total_attempts": "sum"}).first()[0] == valid.count()


def test_empty_input_gives_no_rows(spark):
    assert R.daily_report(valid_df(spark, [])).count() == 0


def test_record_with_a_repeated_key_counts(spark):
    # Made-up record that names a key twice; the last value holds.
    text = ('{"lti_user_id": "a", "lti_user_id": "b", "attempt_type": "run", '
            '"created_at": "2024-01-01 10:00:00.1", "passback_params": "{}"}')
    feed = spark.createDataFrame([(B, 1, text)], "batch_date date, seq bigint, payload string")
    assert [r.total_attempts for r in R.daily_report(validate_attempts(feed)).collect()] == [1]
