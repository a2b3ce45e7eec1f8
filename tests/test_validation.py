"""Record rules: hand-written edge cases with the reason and values they must give."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from attemptlake.operators import validate as V
from attemptlake.sources.feed import read_feed

BASE = {
    "lti_user_id": "u1",
    "attempt_type": "submit",
    "is_correct": 1,
    "created_at": "2024-01-01 10:00:00.123456",
    "passback_params": "{'oauth_consumer_key': '', 'lis_result_sourcedid': 'block-7', "
    "'lis_outcome_service_url': 'https://example.org/grade/7'}",
}
ABSENT = object()


def rec(**changes):
    r = dict(BASE)
    for k, v in changes.items():
        if v is ABSENT:
            r.pop(k, None)
        else:
            r[k] = v
    return json.dumps(r, ensure_ascii=False)


# (payload text, expected reason); the payloads are made up for the test.
CASES = [
    ("null", "record_not_object"),
    ("5", "record_not_object"),
    ("[]", "record_not_object"),
    ('"text"', "record_not_object"),
    ("{not json", "record_not_object"),
    (rec() + " x", "record_not_object"),
    (rec() + " {}", "record_not_object"),
    (rec() + "] x", "record_not_object"),
    (rec() + "," + rec(), "record_not_object"),
    (" " + rec() + "\n", None),
    (rec(lti_user_id=ABSENT), "missing_user_id"),
    (rec(lti_user_id=None), "missing_user_id"),
    (rec(lti_user_id=""), "missing_user_id"),
    (rec(lti_user_id=0), "missing_user_id"),
    (rec(lti_user_id=False), "missing_user_id"),
    (rec(lti_user_id=[]), "missing_user_id"),
    (rec(lti_user_id={}), "missing_user_id"),
    (rec(lti_user_id=123), "user_id_not_string"),
    (rec(lti_user_id=True), "user_id_not_string"),
    (rec(lti_user_id=["a"]), "user_id_not_string"),
    (rec(lti_user_id=" "), None),
    (rec(lti_user_id="0"), None),
    (rec(is_correct=1.0), None),
    (rec(is_correct=True), None),
    (rec(is_correct=0.0), None),
    (rec(is_correct=False), None),
    (rec(is_correct=ABSENT), None),
    (rec(is_correct=None), None),
    (rec(is_correct="1"), "bad_is_correct"),
    (rec(is_correct=""), "bad_is_correct"),
    (rec(is_correct=2), "bad_is_correct"),
    (rec(is_correct=-1), "bad_is_correct"),
    (rec(is_correct=0.5), "bad_is_correct"),
    (rec(is_correct=[]), "bad_is_correct"),
    (rec(attempt_type="RUN"), "bad_attempt_type"),
    (rec(attempt_type="run "), "bad_attempt_type"),
    (rec(attempt_type="Submit"), "bad_attempt_type"),
    (rec(attempt_type=1), "bad_attempt_type"),
    (rec(created_at="2024-01-01 10:00:00.5"), None),
    (rec(created_at="2024-1-5 3:4:5.6"), None),
    (rec(created_at="2024-01-01  10:00:00.1"), None),
    (rec(created_at="2024-03-10 02:30:00.1"), None),
    (rec(created_at="2024-01-01 10:00:00"), "bad_created_at"),
    (rec(created_at="2024-01-01 10:00:00.1234567"), "bad_created_at"),
    (rec(created_at="2024-01-01T10:00:00.1"), "bad_created_at"),
    (rec(created_at="2024-01-01 10:00:00.1Z"), "bad_created_at"),
    (rec(created_at=" 2024-01-01 10:00:00.1"), "bad_created_at"),
    (rec(created_at="2024-01-01 10:00:00.1\n"), "bad_created_at"),
    (rec(created_at="2024-02-30 10:00:00.1"), "bad_created_at"),
    (rec(created_at="2024-01-01 24:00:00.1"), "bad_created_at"),
    (rec(created_at="2024-01-01 10:00:60.1"), "bad_created_at"),
    (rec(created_at="0000-01-01 10:00:00.1"), "bad_created_at"),
    (rec(created_at=1), "created_at_not_string"),
    (rec(created_at=True), "created_at_not_string"),
    (rec(passback_params="{}"), None),
    (rec(passback_params="{'other': 5}"), None),
    (rec(passback_params='{"oauth_consumer_key": "k"}'), None),
    (rec(passback_params="{'oauth_consumer_key': 'k',}"), None),
    (rec(passback_params="{'oauth_consumer_key': u'x'}"), None),
    (rec(passback_params="{'oauth_consumer_key': '\\x41'}"), None),
    (rec(passback_params="{'oauth_consumer_key': 'a', 'oauth_consumer_key': 'b'}"), None),
    (rec(passback_params="{'oauth_consumer_key': None}"), None),
    (rec(passback_params="  {'a': 1}"), None),
    (rec(passback_params="{'a': null}"), "passback_unparsable"),
    (rec(passback_params="{'a': 'x'} junk"), "passback_unparsable"),
    (rec(passback_params="f()"), "passback_unparsable"),
    (rec(passback_params="{'a': 'b'"), "passback_unparsable"),
    (rec(passback_params={"a": 1}), "passback_unparsable"),
    (rec(passback_params=5), "passback_unparsable"),
    (rec(passback_params="None"), "passback_not_dict"),
    (rec(passback_params="5"), "passback_not_dict"),
    (rec(passback_params="[]"), "passback_not_dict"),
    (rec(passback_params="[1, 2]"), "passback_not_dict"),
    (rec(passback_params="{[1]: 2}"), "passback_not_dict"),
    (rec(passback_params="{'oauth_consumer_key': 5}"), "passback_field_type"),
    (rec(passback_params="{'lis_result_sourcedid': True}"), "passback_field_type"),
    (rec(passback_params="{'lis_outcome_service_url': b'x'}"), "passback_field_type"),
    (rec(passback_params=""), "missing_passback_params"),
    (rec(lti_user_id=5, created_at=ABSENT), "missing_created_at"),
    (rec(is_correct=2, attempt_type="x"), "bad_is_correct"),
    ('{"lti_user_id": "a", "lti_user_id": "b", "attempt_type": "run", '
     '"created_at": "2024-01-01 10:00:00.1", "passback_params": "{}"}', None),
]


@pytest.fixture(scope="module")
def annotated_cases(spark):
    rows = [(dt.date(2024, 1, 2), i + 1, p) for i, (p, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "batch_date date, seq bigint, payload string")
    return {r.seq: r for r in V.annotated(feed).collect()}


def test_half_surrogate_pairs_become_question_marks(spark):
    # Made-up records: Python literals may hold characters that no column can store.
    texts = [r"{'oauth_consumer_key': 'a\ud800b', 'x': '\udfff'}", r"{'\ud800': 1, 'lis_result_sourcedid': 'é'}"]
    feed = spark.createDataFrame([(dt.date(2024, 1, 2), i, rec(passback_params=t)) for i, t in enumerate(texts)],
                                 "batch_date date, seq bigint, payload string")
    got = V.validate_attempts(feed).orderBy("seq").collect()
    assert [(r.oauth_consumer_key, r.lis_result_sourcedid) for r in got] == [("a?b", None), (None, "é")]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case_reason(annotated_cases, i):
    payload, expected = CASES[i]
    got = annotated_cases[i + 1]
    assert got.reason == expected, payload


def test_valid_values(annotated_cases):
    seven = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    plain = ("u1", "", "block-7", "https://example.org/grade/7", True, "submit", seven)
    expected = {
        rec(is_correct=1.0): plain,
        rec(is_correct=True): plain,
        rec(is_correct=0.0): (*plain[:4], False, "submit", seven),
        rec(is_correct=None): (*plain[:4], None, "submit", seven),
        rec(lti_user_id=" "): (" ", *plain[1:]),
        rec(created_at="2024-1-5 3:4:5.6"): (*plain[:6], dt.datetime(2024, 1, 5, 3, 4, 5, 600000)),
        rec(passback_params="{}"): ("u1", None, None, None, True, "submit", seven),
        rec(passback_params='{"oauth_consumer_key": "k"}'): ("u1", "k", None, None, True, "submit", seven),
        rec(passback_params="{'oauth_consumer_key': '\\x41'}"): ("u1", "A", None, None, True, "submit", seven),
        rec(passback_params="{'oauth_consumer_key': u'x'}"): ("u1", "x", None, None, True, "submit", seven),
    }
    found = {CASES[seq - 1][0]: tuple(r[c] for c in V.ATTEMPT_COLUMNS) for seq, r in annotated_cases.items()}
    assert {p: found[p] for p in expected} == expected


def test_fraction_and_dst(annotated_cases):
    by_payload = {CASES[i][0]: r for i, r in ((k - 1, v) for k, v in annotated_cases.items())}
    assert by_payload[rec(created_at="2024-01-01 10:00:00.5")].created_at == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert by_payload[rec(created_at="2024-03-10 02:30:00.1")].created_at == dt.datetime(2024, 3, 10, 2, 30, 0, 100000)
    repeated = by_payload[rec(passback_params="{'oauth_consumer_key': 'a', 'oauth_consumer_key': 'b'}")]
    assert repeated.oauth_consumer_key == "b"
    dup_json = [r for p, r in by_payload.items() if p.startswith('{"lti_user_id": "a", "lti_user_id": "b"')][0]
    assert dup_json.user_id == "b"


def test_severity(annotated_cases):
    for r in annotated_cases.values():
        if r.reason in ("record_not_object", "created_at_not_string", "passback_not_dict"):
            assert r.severity == "error"
        elif r.reason is not None:
            assert r.severity == "warning"
        else:
            assert r.severity is None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_valid_rows_of_whole_feed_keep_the_rules(spark, data_dir, folder):
    feed = read_feed(spark, f"{data_dir}/{folder}/attempt_feed.parquet")
    rows = V.annotated(feed).select("payload", "reason", *V.ATTEMPT_COLUMNS).collect()
    assert len(rows) == feed.count()
    for r in (r for r in rows if r.reason is None):
        record = json.loads(r.payload)
        assert (r.user_id, r.attempt_type) == (record["lti_user_id"], record["attempt_type"])
        assert r.is_correct == record.get("is_correct") and r.attempt_type in ("run", "submit")


def test_received_is_valid_plus_rejected(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/odd/attempt_feed.parquet")
    summary = V.run_summary(V.annotated(feed))
    totals = summary.agg(F.sum("received"), F.sum("processed"), F.sum("skipped")).first()
    assert totals[0] == feed.count()
    assert totals[1] == V.validate_attempts(feed).count()
    assert totals[2] == V.rejected_records(feed).count()
    assert totals[0] == totals[1] + totals[2]


def test_check_views_agree_with_annotation(spark, annotated_cases):
    rows = [(dt.date(2024, 1, 2), i + 1, p) for i, (p, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "batch_date date, seq bigint, payload string")
    required = {r.seq: r for r in V.check_required(feed).collect()}
    for seq, r in required.items():
        reason = annotated_cases[seq].reason
        if reason == "missing_user_id":
            assert r.missing_user_id
    ok = {r.seq: r.ok for r in V.normalize_is_correct(feed).collect()}
    for seq, ann in annotated_cases.items():
        if ann.reason == "bad_is_correct":
            assert ok[seq] is False
    fields = {r.seq: r for r in V.extract_fields(feed).collect()}
    first = fields[CASES.index((rec(lti_user_id=123), "user_id_not_string")) + 1]
    assert first.is_object and json.loads(first.lti_user_id) == 123
    assert fields[1].is_object is False and fields[1].lti_user_id is None
