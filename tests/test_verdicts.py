"""The verdict history: versions, repeated updates, and batches together or in turn."""

import datetime as dt

from attemptlake import config, jobs
from attemptlake.plans.verdicts import read_history, record_verdicts, start_history
from attemptlake.schema import ATTEMPTS, NATURAL_KEY, VALID

TIME = dt.datetime(2024, 1, 5, 12)


def day(n):
    return dt.date(2024, 2, n)


def test_versions_follow_changed_verdicts(spark):
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    def report(batch, seq, user, verdict, days=0):
        return {"batch_date": day(batch), "seq": seq, "user_id": user, "attempt_type": "submit",
                "is_correct": verdict, "created_at": TIME + dt.timedelta(days=days)}

    stored = table(ATTEMPTS, [{**report(1, 0, "a", True), "id": 1, "dt": TIME.date()}])
    feed = [
        report(1, 1, "a", True), report(1, 2, "a", False), report(1, 2, "a", False), report(1, 3, "b", None),
        report(2, 4, "b", None), report(2, 5, "b", True), report(2, 6, "a", False), report(2, 7, "c", True, days=1),
        # This batch breaks a column rule.
        report(3, 8, "a", True), report(3, 9, "x" * 40, True),
        report(4, 10, "a", True), report(4, 11, "b", False),
    ]
    expected = {
        ("a", 1, True, None, day(1), 2), ("a", 2, False, day(1), day(4), 2), ("a", 3, True, day(4), None, 1),
        ("b", 1, None, day(1), day(2), 2), ("b", 2, True, day(2), day(4), 1), ("b", 3, False, day(4), None, 1),
        ("c", 1, True, day(2), None, 1),
    }

    def rows(path):
        columns = ("user_id", "version_no", "is_correct", "valid_from", "valid_to", "report_cnt")
        found = [tuple(r) for r in read_history(spark, path).select(*columns).collect()]
        assert len(found) == len(set(found))
        return set(found)

    together, in_turn = (config.new_work_dir(spark, "history") for _ in range(2))
    for path in (together, in_turn):
        start_history(spark, path, stored)
    record_verdicts(spark, together, table(VALID, feed))
    assert rows(together) == expected
    for batch in (1, 2, 2, 3, 4):
        record_verdicts(spark, in_turn, table(VALID, [r for r in feed if r["batch_date"] == day(batch)]))
    start_history(spark, in_turn, stored)
    assert rows(in_turn) == expected


def test_first_versions_are_the_loaded_table(spark, data_dir):
    source = f"{data_dir}/odd"
    history = jobs.verdict_history(spark, source).collect()
    table = jobs.attempts(spark, source).select(*NATURAL_KEY, "is_correct").collect()
    first = [(r.user_id, r.attempt_type, r.created_at, r.is_correct) for r in history if r.version_no == 1]
    assert len(first) == len(table) and set(first) == {tuple(r) for r in table}
    assert sum(r.valid_to is None for r in history) == len(first) < len(history)
