"""Record validation: every raw record gets its first failing rule, or a typed row.

The rules, in order (the first that fails is reported):

1.  the record is a JSON object                              record_not_object
2-5. user, type, timestamp and passback are present and not
    falsy (null, false, 0, "", [], {})                       missing_*
6.  the user id is a JSON string                             user_id_not_string
7.  is_correct is absent/null or numerically 0 or 1          bad_is_correct
8.  attempt_type is exactly "run" or "submit"                bad_attempt_type
9.  created_at is a string                                   created_at_not_string
10. created_at parses strictly (fraction required)           bad_created_at
11. passback is a string holding one Python literal          passback_unparsable
12. that literal is a dict                                   passback_not_dict
13. its three read keys hold strings or None                 passback_field_type

Everything is one narrow projection over the input: no shuffle, and no Python
except for the rare passback texts described in ``functions.pyfallback``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attemptlake.functions import json_kinds as J
from attemptlake.functions.barriers import fence
from attemptlake.functions.passback import with_passback
from attemptlake.functions.timestamps import with_strict_timestamp
from attemptlake.schema import ATTEMPT_COLUMNS, ERROR_REASONS, PASSBACK_KEYS

_FIELDS = {
    "u": "lti_user_id",
    "t": "attempt_type",
    "c": "is_correct",
    "ts": "created_at",
    "pb": "passback_params",
}


def decode(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_obj`` (payload is a JSON object) and, per read key, the value as
    a VARIANT (``_u``, ``_t``, ``_c``, ``_ts``, ``_pb``), its JSON kind (``_k_u`` ...)
    and, but for the verdict, its text (``_s_u`` ...). Values are null when the record is not an object."""
    text = F.col(payload)
    df = J.with_parsed_json(raw, payload, "_rec")
    df = df.withColumn("_obj", F.col("_rec").isNotNull() & J.is_json_object_text(F.coalesce(text, F.lit(""))))
    return _fields(fence(df))


def decode_variant(df: DataFrame, record: str) -> DataFrame:
    """As ``decode`` for records that are already VARIANT values."""
    df = df.withColumn("_rec", F.col(record))
    df = df.withColumn("_obj", F.coalesce(J.kind(F.col("_rec")).startswith("OBJECT"), F.lit(False)))
    return _fields(fence(df))


def _fields(df: DataFrame) -> DataFrame:
    df = df.withColumns({f"_{s}": F.when(F.col("_obj"), J.field(F.col("_rec"), k)) for s, k in _FIELDS.items()})
    df = fence(df.drop("_rec"))
    # Texts are read once here: taking one out of a VARIANT costs more than comparing it.
    kinds = {f"_k_{s}": J.kind(F.col(f"_{s}")) for s in _FIELDS}
    texts = {f"_s_{s}": J.as_string(F.col(f"_{s}")) for s in _FIELDS if s != "c"}
    return fence(df.withColumns(kinds | texts))


def _falsy(short: str) -> Column:
    return J.is_falsy(F.col(f"_{short}"), F.col(f"_k_{short}"), F.col(f"_s_{short}"))


def _verdict_ok() -> Column:
    c, k = F.col("_c"), F.col("_k_c")
    numeric = J.is_number(k) | (k == "BOOLEAN")
    return c.isNull() | (k == "VOID") | (numeric & J.as_double(c).isin(0.0, 1.0))


def _verdict() -> Column:
    k = F.col("_k_c")
    return F.when(J.is_number(k) | (k == "BOOLEAN"), J.as_double(F.col("_c")) != 0)


def _type_ok() -> Column:
    return (F.col("_k_t") == "STRING") & F.col("_s_t").isin("run", "submit")


def annotate(decoded: DataFrame) -> DataFrame:
    """Add ``reason``, ``severity`` and the seven typed columns to a decoded
    frame. ``reason`` is null for a valid record."""
    df = decoded.withColumn("_ts_text", F.when(F.col("_k_ts") == "STRING", F.col("_s_ts")))
    df = with_strict_timestamp(df, "_ts_text", "_created_at")
    pre = (
        F.when(~F.col("_obj"), "record_not_object")
        .when(_falsy("u"), "missing_user_id")
        .when(_falsy("t"), "missing_attempt_type")
        .when(_falsy("ts"), "missing_created_at")
        .when(_falsy("pb"), "missing_passback_params")
        .when(F.col("_k_u") != "STRING", "user_id_not_string")
        .when(~_verdict_ok(), "bad_is_correct")
        .when(~_type_ok(), "bad_attempt_type")
        .when(F.col("_k_ts") != "STRING", "created_at_not_string")
        .when(F.col("_created_at").isNull(), "bad_created_at")
        .when(F.col("_k_pb") != "STRING", "passback_unparsable")
    )
    df = fence(df.withColumn("_pre", pre).withColumn("_pb_text", F.col("_s_pb")))
    df = fence(with_passback(df, "_pb_text", F.col("_pre").isNull(), "_passback"))
    reason = F.coalesce(F.col("_pre"), F.col("_passback.reason"))
    df = df.withColumn("reason", reason).withColumn(
        "severity",
        F.when(F.col("reason").isin(*ERROR_REASONS), "error").when(F.col("reason").isNotNull(), "warning"),
    )
    typed = {
        "user_id": F.col("_s_u"),
        "oauth_consumer_key": F.col(f"_passback.{PASSBACK_KEYS[0]}"),
        "lis_result_sourcedid": F.col(f"_passback.{PASSBACK_KEYS[1]}"),
        "lis_outcome_service_url": F.col(f"_passback.{PASSBACK_KEYS[2]}"),
        "is_correct": _verdict(),
        "attempt_type": F.col("_s_t"),
        "created_at": F.col("_created_at"),
    }
    return df.withColumns({name: typed[name] for name in ATTEMPT_COLUMNS})


def annotated(raw: DataFrame) -> DataFrame:
    """decode + annotate over a frame with a ``payload`` text column.

    Keeps the input columns plus ``reason``, ``severity`` and the seven typed
    columns; the intermediate values are dropped, so a persisted result
    holds only what later steps read."""
    keep = [c for c in raw.columns if c not in ATTEMPT_COLUMNS]
    return annotate(decode(raw)).select(*keep, "reason", "severity", *ATTEMPT_COLUMNS)


def valid_rows(ann: DataFrame, keys=("batch_date", "seq")) -> DataFrame:
    return ann.where(F.col("reason").isNull()).select(*keys, *ATTEMPT_COLUMNS)


def rejected_rows(ann: DataFrame, keys=("batch_date", "seq"), payload: str = "payload") -> DataFrame:
    return ann.where(F.col("reason").isNotNull()).select(*keys, "reason", "severity", payload)


def validate_attempts(feed: DataFrame) -> DataFrame:
    """Typed valid attempts, repeats and repeated keys kept, in table column
    order after ``batch_date`` and ``seq``."""
    return valid_rows(annotated(feed))


def rejected_records(feed: DataFrame) -> DataFrame:
    """Quarantine rows: each rejected record with its first failing reason,
    severity and the payload unchanged."""
    return rejected_rows(annotated(feed))


# --- The individual checks, each over the records it applies to. -------------


def extract_fields(feed: DataFrame) -> DataFrame:
    """The five read fields as JSON text with their kinds kept ('"u1"', '5',
    'null'); an absent key is SQL null; non-objects have all five null."""
    d = decode(feed)
    return d.select(
        "batch_date",
        "seq",
        F.col("_obj").alias("is_object"),
        *[J.json_text(F.col(f"_{s}")).alias(k) for s, k in _FIELDS.items()],
    )


def check_required(feed: DataFrame) -> DataFrame:
    """Independent missing-or-falsy flags for the four required fields."""
    d = decode(feed).where("_obj")
    return d.select(
        "batch_date",
        "seq",
        _falsy("u").alias("missing_user_id"),
        _falsy("t").alias("missing_attempt_type"),
        _falsy("ts").alias("missing_created_at"),
        _falsy("pb").alias("missing_passback_params"),
    )


def check_user_id(feed: DataFrame) -> DataFrame:
    """For present user ids: is it a JSON string, and its text when it is."""
    d = decode(feed).where(F.col("_obj") & ~_falsy("u"))
    is_str = F.col("_k_u") == "STRING"
    return d.select(
        "batch_date",
        "seq",
        is_str.alias("user_id_is_string"),
        F.when(is_str, F.col("_s_u")).alias("user_id"),
    )


def normalize_is_correct(feed: DataFrame) -> DataFrame:
    """Domain check of the verdict and its nullable boolean value."""
    d = decode(feed).where("_obj")
    ok = _verdict_ok()
    return d.select("batch_date", "seq", ok.alias("ok"), F.when(ok, _verdict()).alias("is_correct"))


def check_attempt_type(feed: DataFrame) -> DataFrame:
    """For present attempt types: exactly 'run' or 'submit' (case and spaces matter)."""
    d = decode(feed).where(F.col("_obj") & ~_falsy("t"))
    return d.select("batch_date", "seq", _type_ok().alias("ok"))


def parse_created_at(feed: DataFrame) -> DataFrame:
    """Strict parse of present timestamps: reason null and the value, or the reason."""
    d = decode(feed).where(F.col("_obj") & ~_falsy("ts"))
    is_str = F.col("_k_ts") == "STRING"
    d = d.withColumn("_ts_text", F.when(is_str, F.col("_s_ts")))
    d = with_strict_timestamp(d, "_ts_text", "_v")
    reason = F.when(~is_str, "created_at_not_string").when(F.col("_v").isNull(), "bad_created_at")
    return d.select("batch_date", "seq", reason.alias("reason"), F.col("_v").alias("created_at"))


def _passback_checked(feed: DataFrame) -> DataFrame:
    d = decode(feed).where(F.col("_obj") & ~_falsy("pb"))
    d = d.withColumn("_pb_text", F.col("_s_pb"))
    is_str = F.col("_k_pb") == "STRING"
    d = with_passback(d, "_pb_text", is_str, "_passback")
    return d.withColumn(
        "_pb_reason", F.when(~is_str, "passback_unparsable").otherwise(F.col("_passback.reason"))
    )


def parse_passback_reason(feed: DataFrame) -> DataFrame:
    """Whether the passback text is one Python literal that is a dict."""
    d = _passback_checked(feed)
    reason = F.when(F.col("_pb_reason") != "passback_field_type", F.col("_pb_reason"))
    return d.select("batch_date", "seq", reason.alias("reason"))


def passback_fields(feed: DataFrame) -> DataFrame:
    """The three grading fields of passback dicts, with the field-type check."""
    d = _passback_checked(feed).where(
        F.col("_pb_reason").isNull() | (F.col("_pb_reason") == "passback_field_type")
    )
    return d.select(
        "batch_date",
        "seq",
        F.col("_pb_reason").alias("reason"),
        *[F.col(f"_passback.{k}").alias(k) for k in PASSBACK_KEYS],
    )


# --- Per-batch counts over the annotated feed. --------------------------------


def run_summary(ann: DataFrame) -> DataFrame:
    """Per batch: records received, processed (valid) and skipped."""
    return (
        ann.groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("reason").isNull()).alias("processed"))
        .select("batch_date", "received", "processed", (F.col("received") - F.col("processed")).alias("skipped"))
    )


def rejection_counts(ann: DataFrame) -> DataFrame:
    """Quarantined records per batch day and reason."""
    return (
        ann.where(F.col("reason").isNotNull())
        .groupBy("batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_cnt"))
    )


def out_of_window_records(valid: DataFrame) -> DataFrame:
    """Per batch: valid records, and those timestamped before or after the
    requested day. They are still loaded; this only reports them."""
    day = F.to_date("created_at")
    return valid.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(day < F.col("batch_date")).alias("before_window"),
        F.count_if(day > F.col("batch_date")).alias("after_window"),
    )
