"""Plan shape: single-pass validation, pushed filters, pruned partitions, no Python in metrics."""

import datetime as dt
import re

from attemptlake.operators import dashboard as D
from attemptlake.operators import validate as V
from attemptlake.plans import load as L
from attemptlake.sources.feed import attempts_table, extract_window, read_feed


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_parses_each_record_once(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/sf0.001/attempt_feed.parquet")
    plan = optimized(V.validate_attempts(feed))
    assert plan.count("parseJson") == 1
    assert plan.count("parse_passback_literal") == 1
    assert len(plan) < 40_000


def test_validation_reads_each_text_once(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/sf0.001/attempt_feed.parquet")
    plan = optimized(V.validate_attempts(feed))
    for column in ("_u", "_t", "_ts", "_pb"):
        assert len(re.findall(rf"variant_get\({column}#\d+, \$, StringType", plan)) == 1


def test_window_filter_reaches_the_scan(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/sf0.001/attempt_feed.parquet")
    plan = physical(extract_window(feed, dt.date(2025, 10, 2)))
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date,2025-10-01)]" in plan


def test_dashboard_over_table_prunes_dt_and_stays_in_jvm(spark, data_dir, scratch):
    table = f"{scratch}/attempts"
    L.init_table(attempts_table(spark, f"{data_dir}/sf0.001/stored_attempts.parquet"), table)
    df = D.dau_vs_attempts(D.date_filter(attempts_table(spark, table), dt.date(2025, 7, 1), dt.date(2025, 7, 31)))
    plan = physical(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "dt#" in plan
    assert "ReadSchema: struct<user_id:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    got = {r.dt for r in df.collect()}
    assert got and all(dt.date(2025, 7, 1) <= d <= dt.date(2025, 7, 31) for d in got)
