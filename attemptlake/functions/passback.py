"""Passback parameters: a Python dict literal held in a JSON string.

Almost every passback is a flat dict of plainly quoted strings (or None).
Those are recognised by one whole-string pattern and their three fields are
read with regular expressions, in the JVM. Everything else (escapes, byte or
unicode prefixes aside from ``u``, numbers, nested values, other literal
kinds, broken text) goes to ``ast.literal_eval`` in an Arrow UDF, which sees
only those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attemptlake.functions.barriers import fence
from attemptlake.functions.pyfallback import parse_passback_literal
from attemptlake.schema import PASSBACK_KEYS

# A quoted string with no quote, backslash or line break inside.
_STR = r"""[uU]?(?:'[^'"\\\x00-\x1F]*'|"[^'"\\\x00-\x1F]*")"""
_VALUE = rf"(?:{_STR}|None)"
_PAIR = rf"{_STR} *: *{_VALUE}"
FLAT_DICT = rf"^\{{ *(?:{_PAIR} *(?:, *{_PAIR} *)*(?:, *)?)?\}}\z"


def is_flat_dict(text: Column) -> Column:
    return text.rlike(FLAT_DICT)


def _last_value(text: Column, key: str) -> Column:
    """The last value of ``key`` in a flat dict, with its opening quote: "" for None, null without the key.

    In a flat dict quotes only enclose strings, and only a key is followed by a colon.
    The pattern starts with plain letters, which are found much faster than a quote of either kind."""
    pattern = rf"""{key}(?<=['"]{key})['"] *: *(?:[uU]?(['"][^'"]*)|None)"""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))


def with_passback(df: DataFrame, text: str, run: Column, out: str) -> DataFrame:
    """Add ``out``: struct(reason, oauth_consumer_key, lis_result_sourcedid,
    lis_outcome_service_url) for the passback text in column ``text``, for
    rows where ``run`` holds (null elsewhere).

    Flat dicts are read in the JVM: one pattern finds the last value of each read
    key, which counts when a key is repeated in Python. Other texts go to
    ``ast.literal_eval`` in Python.
    """
    t = F.col(text)
    flat = f"{out}_flat"
    df = fence(df.withColumn(flat, run & is_flat_dict(t)))
    quoted = {f"{out}_{k}": F.when(F.col(flat), _last_value(t, k)) for k in PASSBACK_KEYS}
    df = fence(df.withColumns(quoted))
    fast = F.struct(
        F.lit(None).cast("string").alias("reason"),
        *[F.when(F.col(q) != "", F.substr(q, F.lit(2))).alias(k) for q, k in zip(quoted, PASSBACK_KEYS)],
    )
    slow = parse_passback_literal(F.when(run & ~F.col(flat), t))
    df = df.withColumn(out, F.when(F.col(flat), fast).when(run, slow))
    return df.drop(flat, *quoted)
