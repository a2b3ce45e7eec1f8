"""Response decoding, failed fetches, the API source and the JDBC load."""

import datetime as dt
import json

from pyspark.sql import functions as F

from attemptlake.operators import validate as V
from attemptlake.sources import api as A
from attemptlake.sources import responses as RS
from attemptlake.sources.feed import extract_window

REC = json.dumps({"lti_user_id": "u1", "attempt_type": "run", "created_at": "2024-01-01 10:00:00.1",
                  "passback_params": "{}"})


def responses_df(spark, rows):
    # Made-up API responses: (id, status, body).
    full = [(i, "c1", "2024-01-01 00:00:00.000000", "2024-01-01 23:59:59.999999",
             dt.datetime(2024, 1, 2, 7), s, b) for i, s, b in rows]
    return spark.createDataFrame(full, A.SCHEMA)


def test_decode_and_failures(spark):
    df = responses_df(spark, [
        (1, 200, f"[{REC}, null, 5, {REC}]"), (2, 200, "[]"), (3, 500, f"[{REC}]"),
        (4, 200, None), (5, 200, ""), (6, 200, f"[{REC}"), (7, 200, json.dumps({"data": []})),
        (8, 429, "<html>slow down</html>"), (9, 200, "[1] x"), (10, 200, "[1][2]"), (11, 200, "[1]] x")])
    fails = {r.request_id: r.failure for r in RS.fetch_failures(df).collect()}
    assert fails == {3: "http_error", 4: "not_json_array", 5: "not_json_array", 6: "not_json_array",
                     7: "not_json_array", 8: "http_error", 9: "not_json_array", 10: "not_json_array",
                     11: "not_json_array"}
    decoded = RS.decode_payload(df).orderBy("request_id", "seq").collect()
    assert [(r.request_id, r.seq) for r in decoded] == [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert json.loads(decoded[0].payload) == json.loads(REC) and decoded[1].payload == "null"
    assert decoded[0].batch_date == dt.date(2024, 1, 1)
    ann = V.annotate(V.decode_variant(RS.decode_elements(df), "record"))
    reasons = [r.reason for r in ann.orderBy("seq").collect()]
    assert reasons == [None, "record_not_object", "record_not_object", None]


def test_bodies_beyond_one_variant_give_all_records(spark):
    # Made-up records that add up to more than the 128 MiB one VARIANT can hold.
    record = json.dumps({"a": "x" * 1_000_000})
    df = responses_df(spark, [(1, 200, None), (2, 200, None)]).withColumn(
        "body", F.concat(F.lit("["), F.repeat(F.lit(record + ","), 136), F.lit("5]"), F.when(F.col("request_id") == 2, "]").otherwise("")))
    assert [(r.request_id, r.failure) for r in RS.fetch_failures(df).collect()] == [(2, "not_json_array")]
    found = RS.decode_payload(df).agg(F.count("*"), F.max("seq"), F.max(F.length("payload"))).first()
    assert tuple(found) == (137, 137, len(record) - 1)


def fake_transport(url, params, timeout):
    # Made-up server: one record per day, 503 for client "down".
    if params["client"] == "down":
        return 503, "unavailable"
    return 200, json.dumps([{"lti_user_id": params["client"], "attempt_type": "run",
                             "created_at": params["start"][:10] + " 08:00:00.5", "passback_params": "{}"}])


class FakeApi(A.AttemptApiSource):
    transport = staticmethod(fake_transport)

    @classmethod
    def name(cls):
        return "attempt_api_fake"


def test_api_source_one_partition_per_window(spark):
    spark.dataSource.register(FakeApi)
    df = (spark.read.format("attempt_api_fake").option("url", "http://api.invalid/attempts")
          .option("clients", "a,b,down").option("client_key", "secret")
          .option("start_date", "2024-01-01").option("end_date", "2024-01-03").load())
    assert df.rdd.getNumPartitions() == 9
    rows = df.collect()
    assert len(rows) == 9 and sum(r.http_status == 503 for r in rows) == 3
    assert sorted({r.window_start for r in rows}) == [f"2024-01-0{d} 00:00:00.000000" for d in (1, 2, 3)]
    valid = V.valid_rows(V.annotate(V.decode_variant(RS.decode_elements(df), "record")),
                         keys=("request_id", "batch_date", "seq"))
    assert valid.count() == 6


def test_extract_window(spark):
    feed = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, REC, None), (dt.date(2024, 1, 2), 2, REC, None)],
        "batch_date date, seq bigint, payload string, fetched_at timestamp_ntz")
    out = extract_window(feed, dt.date(2024, 1, 2)).collect()
    assert [(r.seq, r.window_start, r.window_end) for r in out] == [
        (1, "2024-01-01 00:00:00.000000", "2024-01-01 23:59:59.999999")]
    assert extract_window(feed, dt.date(2024, 3, 1)).count() == 0


def test_run_failures(spark):
    from attemptlake.plans.daily import run_failures
    from attemptlake.schema import VALID

    responses = responses_df(spark, [(1, 500, ""), (2, 200, "[]")])
    rows = [(dt.date(2024, 1, 1), 1, "u" * 33, None, None, None, None, "run", dt.datetime(2024, 1, 1, 1)),
            (dt.date(2024, 1, 3), 2, "ok", None, None, None, None, "run", dt.datetime(2024, 1, 3, 1))]
    out = {r.batch_date: r for r in run_failures(responses, spark.createDataFrame(rows, VALID)).collect()}
    assert (out[dt.date(2024, 1, 1)].failed_fetches, out[dt.date(2024, 1, 1)].too_long_user_id) == (1, 1)
    assert out[dt.date(2024, 1, 1)].aborts and not out[dt.date(2024, 1, 3)].aborts
