"""Schemas, rule order and fixed labels shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed as landed from the daily API pull: one record per row.
FEED = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Whole API responses, one per request.
RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Records as landed from those responses; element_no is the place in the array, from 1.
LANDED = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("element_no", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The seven typed columns a valid record becomes, in table order.
ATTEMPT_COLUMNS = [
    "user_id",
    "oauth_consumer_key",
    "lis_result_sourcedid",
    "lis_outcome_service_url",
    "is_correct",
    "attempt_type",
    "created_at",
]

VALID = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("oauth_consumer_key", T.StringType()),
        T.StructField("lis_result_sourcedid", T.StringType()),
        T.StructField("lis_outcome_service_url", T.StringType()),
        T.StructField("is_correct", T.BooleanType()),
        T.StructField("attempt_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The attempts table; dt is the partition column (date of created_at).
ATTEMPTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("oauth_consumer_key", T.StringType()),
        T.StructField("lis_result_sourcedid", T.StringType()),
        T.StructField("lis_outcome_service_url", T.StringType()),
        T.StructField("is_correct", T.BooleanType()),
        T.StructField("attempt_type", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("dt", T.DateType(), False),
    ]
)
TABLE_COLUMNS = [f.name for f in ATTEMPTS.fields]

# Natural key of an attempt; the table holds each key once.
NATURAL_KEY = ["user_id", "attempt_type", "created_at"]

# Column rules of the attempts table.
USER_ID_MAX_LEN = 32
ATTEMPT_TYPES = ("run", "submit")

QUARANTINE = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Rejection reasons in the order the checks run; the first failing one is
# reported. Severity "error" marks the cases where a plain loader would hit an
# unexpected exception rather than a rule violation.
REASONS = [
    ("record_not_object", "error"),
    ("missing_user_id", "warning"),
    ("missing_attempt_type", "warning"),
    ("missing_created_at", "warning"),
    ("missing_passback_params", "warning"),
    ("user_id_not_string", "warning"),
    ("bad_is_correct", "warning"),
    ("bad_attempt_type", "warning"),
    ("created_at_not_string", "error"),
    ("bad_created_at", "warning"),
    ("passback_unparsable", "warning"),
    ("passback_not_dict", "error"),
    ("passback_field_type", "warning"),
]
ERROR_REASONS = tuple(r for r, s in REASONS if s == "error")

# Keys read from the passback dict, in output order.
PASSBACK_KEYS = ("oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url")

# Dashboard verdict labels (Russian: "Successful", "Wrong").
VERDICT_TRUE_LABEL = "Успешно"
VERDICT_FALSE_LABEL = "Неверно"

# Header of the persistent daily report, in column order.
REPORT_HEADER = [
    "created_at",
    "total_attempts",
    "unique_users",
    "successful_attempts",
    "success_rate",
    "run_cnt",
    "submit_cnt",
]

REPORT = T.StructType(
    [T.StructField("batch_date", T.DateType()), T.StructField("created_at", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in REPORT_HEADER[1:4]]
    + [T.StructField("success_rate", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in REPORT_HEADER[5:]]
)

RUN_SUMMARY = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("received", T.LongType()),
        T.StructField("processed", T.LongType()),
        T.StructField("skipped", T.LongType()),
    ]
)
