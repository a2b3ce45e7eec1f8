"""Loading: first-wins dedup, constraints, ids, idempotence, and a brute-force
sequential load compared with the one-plan load."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from attemptlake.operators import dedup as DD
from attemptlake.operators import validate as V
from attemptlake.operators.constraints import check_constraints
from attemptlake.plans import load as L
from attemptlake.schema import ATTEMPTS
from attemptlake.sources.feed import attempts_table, read_feed
from tests.load_model import sequential_load


def payload(user, typ="submit", ts="2024-01-01 10:00:00.100000", verdict=1):
    # Made-up attempt records for the test.
    return json.dumps({"lti_user_id": user, "attempt_type": typ, "is_correct": verdict,
                       "created_at": ts, "passback_params": "{}"})


def feed_df(spark, rows):
    return spark.createDataFrame(rows, "batch_date date, seq bigint, payload string")


D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def test_first_row_wins_within_batch(spark):
    rows = [(D1, 1, payload("u1", verdict=1)), (D1, 2, payload("u1", verdict=0)),
            (D1, 3, payload("u1", typ="run", verdict=None)),
            (D1, 4, payload("u1", ts="2024-01-01 10:00:00.100001")),
            (D1, 5, payload("u2")), (D1, 5, payload("u2"))]
    out = DD.dedup_first_wins(V.validate_attempts(feed_df(spark, rows))).collect()
    assert len(out) == 4
    u1_submit = [r for r in out if r.user_id == "u1" and r.attempt_type == "submit"
                 and r.created_at.microsecond == 100000]
    assert len(u1_submit) == 1 and u1_submit[0].seq == 1 and u1_submit[0].is_correct is True


def test_trailing_spaces_beyond_32_are_cut(spark):
    uid = "a" * 32
    rows = [(D1, 1, payload(uid + "  ")), (D1, 2, payload(uid)), (D1, 3, payload("b "))]
    out = DD.dedup_first_wins(V.validate_attempts(feed_df(spark, rows))).collect()
    assert sorted(r.user_id for r in out) == sorted([uid, "b "])
    checks = check_constraints(V.validate_attempts(feed_df(spark, rows))).first()
    assert checks.passes and checks.too_long_user_id == 0


def test_violation_writes_nothing_and_reload_adds_nothing(spark, scratch):
    table = f"{scratch}/attempts"
    stored = spark.createDataFrame(
        [(7, "s", None, None, None, True, "submit", dt.datetime(2024, 1, 1, 9), D1)], ATTEMPTS)
    L.init_table(stored, table)
    bad = [(D2, 1, payload("x" * 33)), (D2, 2, payload("ok"))]
    res = L.append_new(spark, V.validate_attempts(feed_df(spark, bad)), table)
    assert res.failed_batches == [D2]
    assert attempts_table(spark, table).count() == 1
    good = [(D3, 10, payload("u1")), (D3, 11, payload("u2", ts="2024-01-02 23:59:59.999999")),
            (D3, 12, payload("s", ts="2024-01-01 09:00:00.000000", verdict=0))]
    valid = V.validate_attempts(feed_df(spark, good))
    L.append_new(spark, valid, table)
    after = attempts_table(spark, table)
    assert after.count() == 3
    ids = {r.user_id: r.id for r in after.collect()}
    assert ids["s"] == 7 and ids["u1"] > 7 and ids["u2"] > ids["u1"]
    stored_row = after.where("user_id = 's'").first()
    assert stored_row.is_correct is True
    L.append_new(spark, valid, table)
    assert attempts_table(spark, table).count() == 3


def test_empty_batch_is_a_no_op(spark, scratch):
    table = f"{scratch}/attempts"
    empty = V.validate_attempts(feed_df(spark, []))
    res = L.append_new(spark, empty, table)
    assert res.days == [] and attempts_table(spark, table).count() == 0


def test_missing_table_reads_empty_with_schema(spark, scratch):
    df = attempts_table(spark, f"{scratch}/nothing-here")
    assert df.count() == 0 and df.schema == ATTEMPTS


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/odd/attempt_feed.parquet")
    stored = attempts_table(spark, f"{data_dir}/odd/stored_attempts.parquet")
    raw = [(r.batch_date, r.seq, tuple(r[c] for c in V.ATTEMPT_COLUMNS)) for r in V.validate_attempts(feed).collect()]
    keys = [(r.user_id, r.attempt_type, r.created_at) for r in stored.collect()]
    inserted, stats = sequential_load(raw, keys)
    return feed, stored, inserted, stats


def test_one_plan_load_equals_sequential_load(spark, odd):
    feed, stored, inserted, _ = odd
    new = L.new_rows(V.validate_attempts(feed), stored).collect()
    got = {(r.user_id, r.attempt_type, r.created_at): (r.batch_date, r.seq, r) for r in new}
    assert set(got) == set(inserted)
    for key, (bd, seq, row) in inserted.items():
        gbd, gseq, g = got[key]
        assert (gbd, gseq) == (bd, seq)
        assert (g.user_id, g.oauth_consumer_key, g.lis_result_sourcedid, g.lis_outcome_service_url,
                g.is_correct, g.attempt_type, g.created_at) == row
    max_stored = stored.agg(F.max("id")).first()[0]
    ordered = sorted(new, key=lambda r: (r.batch_date, r.seq))
    ids = [r.id for r in ordered]
    assert ids[0] > max_stored and all(a < b for a, b in zip(ids, ids[1:]))


def test_load_counts_match_sequential_load(spark, odd):
    feed, stored, _, stats = odd
    got = {r.batch_date: r for r in L.load_counts(V.validate_attempts(feed), feed, stored).collect()}
    assert set(got) == {r.batch_date for r in feed.select("batch_date").distinct().collect()}
    for bd, s in stats.items():
        g = got[bd]
        assert (g.valid, g.distinct_keys, g.already_stored, g.failed) == (
            s["valid"], s["distinct_keys"], s["already_stored"], s["failed"])
        assert g.inserted == (0 if s["failed"] else s["distinct_keys"] - s["already_stored"])


def test_backfill_written_equals_plan_and_is_idempotent(spark, odd, scratch):
    feed, stored, inserted, _ = odd
    table = f"{scratch}/attempts"
    L.init_table(stored, table)
    ann = V.annotated(feed)
    L.load_batches(spark, ann, table, f"{scratch}/quarantine")
    first = attempts_table(spark, table)
    assert first.count() == stored.count() + len(inserted)
    assert first.select("id").distinct().count() == first.count()
    assert first.where(F.col("dt") != F.to_date("created_at")).count() == 0
    L.load_batches(spark, ann, table, f"{scratch}/quarantine")
    assert attempts_table(spark, table).count() == first.count()
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.count() == V.rejected_records(feed).count()


def test_redelivered_attempts_match_model(spark, data_dir):
    from tests.load_model import redelivered

    feed = read_feed(spark, f"{data_dir}/odd/attempt_feed.parquet")
    stored = attempts_table(spark, f"{data_dir}/odd/stored_attempts.parquet")
    raw = [(r.batch_date, r.seq, tuple(r[c] for c in V.ATTEMPT_COLUMNS)) for r in V.validate_attempts(feed).collect()]
    verdicts = {(r.user_id, r.attempt_type, r.created_at): r.is_correct for r in stored.collect()}
    want = redelivered(raw, verdicts)
    got = {r.batch_date: (r.repeated_rows, r.verdict_changed)
           for r in L.redelivered_attempts(V.validate_attempts(feed), stored).collect()}
    assert {k: v for k, v in got.items() if v != (0, 0)} == want


def test_id_floor_comes_from_the_log(spark, scratch):
    table = f"{scratch}/attempts"
    stored = spark.createDataFrame(
        [(40, "s", None, None, None, True, "submit", dt.datetime(2024, 1, 1, 9), D1)], ATTEMPTS)
    L.init_table(stored, table)
    assert L.id_floor(spark, table) == 40
    rows = [(D2, 5, payload("a")), (D2, 9, payload("b")), (D3, 2, payload("c"))]
    L.append_new(spark, V.validate_attempts(feed_df(spark, rows)), table)
    ids = sorted(r.id for r in attempts_table(spark, table).collect())
    assert ids[0] == 40 and len(set(ids)) == 4
    assert L.id_floor(spark, table) >= ids[-1]
    more = [(D3, 3, payload("d"))]
    L.append_new(spark, V.validate_attempts(feed_df(spark, more)), table)
    new_id = attempts_table(spark, table).where("user_id = 'd'").first().id
    assert new_id > ids[-1]


def test_whole_table_load_moves_each_row_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(L, "PART_ROWS", 3)
    at = dt.datetime(2024, 1, 1, 9)
    stored = [(i, "s", None, None, None, True, "submit", at, D1) for i in (1, 2)]
    table = spark.createDataFrame(stored, ATTEMPTS)
    # The stored key again, one key in two batches, and a batch with a user id that is too long.
    rows = [(D1, 1, payload("s", ts="2024-01-01 09:00:00.0")), (D1, 2, payload("a", verdict=0)), (D2, 1, payload("a")),
            (D2, 2, payload("b")), (D3, 1, payload("c")), (D3, 2, payload("x" * 33))]
    rows += [(D2, 3 + i, payload(f"n{i}")) for i in range(9)]
    V.validate_attempts(feed_df(spark, rows)).write.parquet(f"{scratch}/valid")
    loaded = L.table_after_load(spark.read.parquet(f"{scratch}/valid"), table)
    got = loaded.collect()
    users = ["s", "s", "a", "b", *[f"n{i}" for i in range(9)]]
    assert sorted(r.user_id for r in got) == sorted(users)
    assert [r.is_correct for r in got if r.user_id == "a"] == [False]
    assert len({r.id for r in got}) == len(users) and {r.id for r in got if r.user_id == "s"} == {1, 2}
    assert sum("Repartition" in line for line in loaded._jdf.queryExecution().optimizedPlan().toString().splitlines()) == 1


def test_only_rejected_records_are_held_with_their_payload(spark):
    day = dt.date(2024, 1, 1)
    ann = L.held(V.annotated(feed_df(spark, [(day, 1, payload("u1")), (day, 2, "broken")])))
    try:
        assert sorted((r.seq, r.user_id, r.payload) for r in ann.collect()) == [(1, "u1", None), (2, None, "broken")]
    finally:
        ann.unpersist()
