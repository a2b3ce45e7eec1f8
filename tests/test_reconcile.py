"""Reconciliation of responses, landed records, reports and the table."""

import datetime as dt
import json
from collections import Counter, defaultdict

from attemptlake import jobs
from attemptlake.operators import reconcile as RC
from attemptlake.schema import LANDED
from attemptlake.sources import responses as RS
from attemptlake.sources.api import SCHEMA
from tests.load_model import sequential_load


def test_report_reconciliation(spark, data_dir):
    source = f"{data_dir}/odd"
    valid, stored, table = jobs.validated_table(spark, source), jobs.stored(spark, source), jobs.attempts(spark, source)
    found = {r.dt: r for r in RC.report_reconciliation(valid, stored, table).collect()}
    rows = [(r.batch_date, r.seq, tuple(r)[2:]) for r in valid.collect()]
    inserted, batches = sequential_load(rows, {(r.user_id, r.attempt_type, r.created_at) for r in stored.collect()})
    reported = Counter(r[6].date() for _, _, r in rows)
    failed = Counter(r[6].date() for batch, _, r in rows if batches[batch]["failed"])
    new = Counter(key[2].date() for key in inserted)
    for day, r in found.items():
        assert (r.reported, r.failed, r.repeated) == (reported[day], failed[day], reported[day] - failed[day] - new[day])
        assert r.in_table == r.stored_before + r.reported - r.failed - r.repeated
    assert sum(r.reported for r in found.values()) == len(rows)
    assert {d: r.in_table for d, r in found.items() if r.in_table} == Counter(r.dt for r in table.collect())
    assert any(r.failed for r in found.values()) and any(r.repeated for r in found.values())


def landing(spark, responses, landed):
    # Made-up responses (id, status, body) and landed rows (request, place, day, payload).
    full = [(i, "c", "2024-01-01 00:00:00.000000", "2024-01-01 23:59:59.999999", dt.datetime(2024, 1, 2), s, b) for i, s, b in responses]
    rows = [(n, r, e, dt.date(2024, 1, d), p) for n, (r, e, d, p) in enumerate(landed)]
    elements = RS.decode_runs(spark.createDataFrame(full, SCHEMA))
    return {r.request_id: tuple(r)[1:] for r in RC.landing_lineage(elements, spark.createDataFrame(rows, LANDED)).collect()}


def test_landing_lineage_cases(spark):
    body = '[{"b": 1, "a": "\\u00e9"}, null, [1, 2], "x"]'
    whole = [(1, 1, 1, '{"a":"é","b":1}'), (1, 2, 1, "null"), (1, 3, 1, "[1,2]"), (1, 4, 1, '"x"')]
    found = landing(spark, [(1, 200, body), (2, 200, body), (3, 500, body), (4, 200, "[]"), (5, 200, "[5]")], [
        *whole, (2, 1, 1, '{"a":"é","b":2}'), (2, 2, 2, "null"), (2, 2, 1, "nul"), (2, 9, 1, "5"), (3, 1, 1, "5"),
        (None, 1, 1, "5"), (None, 1, 1, "5"), (9, 1, 1, "5")])
    # elements, landed, lost, repeated, unmatched, altered, misdated, complete
    assert found == {
        1: (4, 4, 0, 0, 0, 0, 0, True), 2: (4, 4, 2, 1, 1, 2, 1, False), 3: (0, 1, 0, 0, 1, 0, 0, False),
        4: (0, 0, 0, 0, 0, 0, 0, True), 5: (1, 0, 1, 0, 0, 0, 0, False), 9: (0, 1, 0, 0, 1, 0, 0, False),
        None: (0, 2, 0, 0, 2, 0, 0, False)}


def test_landing_lineage_over_a_feed(spark, data_dir):
    source = f"{data_dir}/odd"
    found = {r.request_id: r for r in jobs.landing_lineage(spark, source).collect()}
    elements = {(r.request_id, r.seq): r for r in jobs.decode_payload(spark, source).collect()}
    want = defaultdict(Counter)
    for request, _ in elements:
        want[request]["elements"] += 1
    seen = set()
    for r in spark.read.parquet(f"{source}/landed_records.parquet").collect():
        own, w = elements.get((r.request_id, r.element_no)), want[r.request_id]
        w["landed"] += 1
        if own is None:
            w["unmatched"] += 1
            continue
        w["repeated"] += (r.request_id, r.element_no) in seen
        seen.add((r.request_id, r.element_no))
        try:
            w["altered"] += json.loads(r.payload) != json.loads(own.payload)
        except json.JSONDecodeError:
            w["altered"] += 1
        w["misdated"] += r.batch_date != own.batch_date
    for request, _ in elements.keys() - seen:
        want[request]["lost"] += 1
    for request, r in found.items():
        columns = ("elements", "landed", "lost", "repeated", "unmatched", "altered", "misdated")
        assert {c: r[c] for c in columns} == {c: want[request][c] for c in columns}
        assert r.landed == r.elements - r.lost + r.repeated + r.unmatched
    assert set(want) <= set(found)
