"""The stream ingest equals the batch load, also across a stop and restart."""

import datetime as dt
import json

from pyspark.sql import functions as F

from attemptlake.operators import validate as V
from attemptlake.plans import load as L
from attemptlake.schema import ATTEMPTS, QUARANTINE
from attemptlake.sources.feed import attempts_table
from attemptlake.streaming.ingest import IngestPaths, land_days, run_ingest


def payload(user, day, verdict=1):
    # Made-up attempt records for the test.
    return json.dumps({"lti_user_id": user, "attempt_type": "submit", "is_correct": verdict,
                       "created_at": f"2024-01-{day:02d} 10:00:00.5", "passback_params": "{}"})


def build_feed(spark):
    rows = []
    for d in range(1, 7):
        bd = dt.date(2024, 1, d)
        rows += [(bd, d * 100 + 1, payload(f"u{d}", d)), (bd, d * 100 + 2, payload("hot", d)),
                 (bd, d * 100 + 3, payload("late", 1, verdict=d % 2)), (bd, d * 100 + 4, "[]")]
    rows.append((dt.date(2024, 1, 4), 499, payload("x" * 40, 4)))
    return spark.createDataFrame(rows, "batch_date date, seq bigint, payload string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz"))


def test_stream_equals_batch_with_restart(spark, scratch):
    feed = build_feed(spark)
    stored = spark.createDataFrame(
        [(1, "late", None, None, None, False, "submit", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), dt.date(2024, 1, 1))],
        ATTEMPTS)
    batch_table = f"{scratch}/batch"
    L.init_table(stored, batch_table)
    L.append_new(spark, V.validate_attempts(feed), batch_table)
    want = {(r.user_id, r.created_at, r.is_correct) for r in attempts_table(spark, batch_table).collect()}

    table, landing, done, ckpt = (f"{scratch}/{n}" for n in ("stream", "landing", "done", "ckpt"))
    L.init_table(stored, table)
    paths = IngestPaths(table=table, quarantine=f"{scratch}/q", day_metrics=f"{scratch}/m",
                        summary=f"{scratch}/s", valid=f"{scratch}/v")
    land_days(feed.where("batch_date <= '2024-01-03'"), landing, done)
    run_ingest(spark, landing, done, ckpt, paths)
    run_ingest(spark, landing, done, ckpt, paths)
    # Each later day comes in several files, and is announced on its own.
    for d in (4, 5, 6):
        land_days(feed.where(F.col("batch_date") == f"2024-01-0{d}").repartition(3), landing, done)
    run_ingest(spark, landing, done, ckpt, paths, max_files_per_trigger=1)
    got = attempts_table(spark, table).collect()
    assert {(r.user_id, r.created_at, r.is_correct) for r in got} == want
    assert len({r.id for r in got}) == len(got)
    q = spark.read.schema(QUARANTINE).parquet(paths.quarantine)
    assert q.count() == V.rejected_records(feed).count()
    metrics = {r.dt: r.attempt_cnt for r in spark.read.parquet(paths.day_metrics).collect()}
    per_day = {r.dt: r["count"] for r in attempts_table(spark, table).groupBy("dt").count().collect()}
    assert metrics == per_day
    received = {r.batch_date: r.received for r in spark.read.parquet(paths.summary).collect()}
    assert received == {r.batch_date: r["count"] for r in feed.groupBy("batch_date").count().collect()}
    assert spark.read.parquet(paths.valid).count() == V.validate_attempts(feed).count()
