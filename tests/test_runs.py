"""One run of the daily job per API response, against a run-by-run loader in plain Python."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from attemptlake.operators import validate as V
from attemptlake.plans.load import init_table
from attemptlake.plans.runs import RunPaths, RunsFailed, daily_run, load_runs
from attemptlake.schema import ATTEMPTS
from attemptlake.sources import api as A
from attemptlake.sources import responses as RS
from attemptlake.sources.feed import attempts_table, read_responses
from tests.load_model import normalize


def record(user, day=1, verdict=1):
    # Made-up attempt records.
    return {"lti_user_id": user, "attempt_type": "submit", "is_correct": verdict,
            "created_at": f"2024-01-{day:02d} 10:00:00.5", "passback_params": "{}"}


def response(number, hour, body, day=1, status=200, client="c1"):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (number, client, f"2024-01-{day:02d} 00:00:00.000000", f"2024-01-{day:02d} 23:59:59.999999",
            dt.datetime(2024, 1, 5, hour), status, text)


def paths(root):
    return RunPaths(f"{root}/attempts", f"{root}/quarantine", f"{root}/report", f"{root}/log")


def rows(spark, path, *columns):
    return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()), key=str)


def test_runs_in_order_and_again(spark, scratch):
    p = paths(scratch)
    old = (7, "a", None, None, None, None, "submit", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), dt.date(2024, 1, 1))
    init_table(spark.createDataFrame([old], ATTEMPTS), p.table)
    table = spark.createDataFrame([
        response(1, 9, [record("b", verdict=0), record("a"), record("new")], client="c2"),
        response(2, 8, [record("b"), None, record("b", verdict=0), 5]),
        response(3, 7, [record("b"), record("x" * 33)]),
        response(4, 7, "busy", status=503), response(5, 7, {"data": []}), response(6, 7, []),
        response(7, 9, [record("last", 2), record("new")], day=2),
    ], A.SCHEMA)
    log = {r.request_id: r for r in load_runs(spark, table, p).collect()}
    assert {i: (r.received, r.processed, r.skipped, r.failure) for i, r in log.items()} == {
        1: (3, 3, 0, None), 2: (4, 2, 2, None), 3: (2, 2, 0, "broken_table_rules"), 4: (0, 0, 0, "http_error"),
        5: (0, 0, 0, "not_json_array"), 6: (0, 0, 0, None), 7: (2, 2, 0, None)}
    found = attempts_table(spark, p.table).orderBy("id").collect()
    # Run 2 came before run 1, so its verdict for "b" stays.
    assert [(r.user_id, r.is_correct) for r in found] == [("a", None), ("b", True), ("new", True), ("last", True)]
    assert len({r.id for r in found}) == 4 and found[0].id == 7
    quarantine = rows(spark, p.quarantine, "request_id", "seq", "reason", "payload")
    assert quarantine == [(2, 2, "record_not_object", "null"), (2, 4, "record_not_object", "5")]
    report = rows(spark, p.report, "request_id", "created_at", "total_attempts", "unique_users")
    assert report == [(1, "2024-01-01", 3, 3), (2, "2024-01-01", 2, 1), (7, "2024-01-01", 1, 1), (7, "2024-01-02", 1, 1)]

    load_runs(spark, table, p)
    assert attempts_table(spark, p.table).count() == 4
    assert rows(spark, p.quarantine, "request_id", "seq", "reason", "payload") == quarantine
    assert rows(spark, p.report, "request_id", "created_at", "total_attempts", "unique_users") == report
    assert len(rows(spark, p.log, "request_id")) == 7

    # A run that went well the second time leaves nothing of its first outcome.
    load_runs(spark, spark.createDataFrame([response(2, 8, "busy", status=503)], A.SCHEMA), p)
    assert rows(spark, p.quarantine, "request_id") == []
    assert [r[0] for r in rows(spark, p.report, "request_id")] == [1, 7, 7]
    assert dict(rows(spark, p.log, "request_id", "failure"))[2] == "http_error"


def test_equals_run_by_run_loader(spark, scratch, data_dir):
    source = read_responses(spark, f"{data_dir}/odd/feed_responses.parquet")
    stored = attempts_table(spark, f"{data_dir}/odd/stored_attempts.parquet")
    p = paths(scratch)
    init_table(stored, p.table)
    load_runs(spark, source, p)
    held = {(r.user_id, r.attempt_type, r.created_at): r.id for r in stored.collect()}
    top = max(held.values())
    elements = V.decode_variant(RS.decode_elements(source), "record")
    valid = {}
    for r in V.valid_rows(V.annotate(elements), keys=("request_id", "seq")).collect():
        valid.setdefault(r.request_id, []).append(r)
    new = []
    for run in source.select("request_id", "requested_at").orderBy("requested_at", "request_id").collect():
        own = sorted(valid.get(run.request_id, []), key=lambda r: r.seq)
        if any(len(normalize(r.user_id)) > 32 for r in own):
            continue
        for r in own:
            key = (normalize(r.user_id), r.attempt_type, r.created_at)
            if key not in held:
                held[key] = None
                new.append((*key, r.is_correct, r.lis_result_sourcedid))
    got = attempts_table(spark, p.table).where(F.col("id") > top).orderBy("id").collect()
    assert [(r.user_id, r.attempt_type, r.created_at, r.is_correct, r.lis_result_sourcedid) for r in got] == new
    assert new and attempts_table(spark, p.table).count() == len(held)


def answers(url, params, timeout):
    # Made-up server; client "down" is out of order.
    if params["client"] == "down":
        return 503, "unavailable"
    return 200, json.dumps([{**record(params["client"]), "created_at": params["start"][:10] + " 08:00:00.5"}])


class MadeUpApi(A.AttemptApiSource):
    transport = staticmethod(answers)

    @classmethod
    def name(cls):
        return "attempt_api_runs"


def test_daily_run_starts_from_the_api(spark, scratch):
    spark.dataSource.register(MadeUpApi)

    def source(clients):
        return (spark.read.format("attempt_api_runs").option("url", "http://api.invalid/attempts").option("clients", clients)
                .option("client_key", "secret").option("start_date", "2024-01-01").load())

    p, day = paths(scratch), dt.date(2024, 1, 2)
    with pytest.raises(RunsFailed, match="1 of the runs for 2024-01-01 failed, such as down: http_error"):
        daily_run(spark, source("down"), day, p, f"{scratch}/landing")
    assert attempts_table(spark, p.table).count() == 0
    for _ in range(2):
        log = daily_run(spark, source("a,b"), day, p, f"{scratch}/landing")
        assert [r.processed for r in log.collect()] == [1, 1]
        assert sorted(r.user_id for r in attempts_table(spark, p.table).collect()) == ["a", "b"]
    assert rows(spark, p.log, "client") == [("a",), ("b",), ("down",)]
