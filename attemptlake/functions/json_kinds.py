"""JSON values with their kinds kept, through Spark's VARIANT type.

A plain ``from_json`` with a string schema turns ``123`` into ``"123"`` and
so hides the difference between a numeric and a string user id. Parsing to a
VARIANT keeps the JSON kind of each value, which the record rules depend on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attemptlake.functions.barriers import fence

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_parsed_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: the VARIANT of JSON text column ``text``, null when
    the text as a whole is not one JSON value.

    The parser stops after the first value and ignores what follows. So the
    text is parsed as the first element of an array with a closing mark as the
    second; the mark is only found there if the text is one value and no more.
    An object with a repeated key keeps the key's last value, as Python's decoder
    does. Spark reads that option whenever it copies a plan, so it stays switched
    on in the session."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{mark}"]')))
    df = fence(df.withColumn(out, wrapped))
    whole = F.try_variant_get(F.col(out), "$[1]", "string") == mark
    return df.withColumn(out, F.when(whole, F.try_variant_get(F.col(out), "$[0]", "variant")))


def with_json_array(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: the elements of JSON array text column ``text`` as an
    array of VARIANTs, null when the text as a whole is not one JSON array.

    A VARIANT holds at most 128 MiB. Here each element is one of its own, so the
    text may be as long as a column value can be. The text is followed by a closing
    mark, as in ``with_parsed_json``. An element above 128 MiB makes the text
    undecodable, so it counts as not an array."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = uuid.uuid4().hex
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(f',["{mark}"]]')), "array<array<variant>>", strict)
    df = fence(df.withColumn(out, wrapped))
    end = F.try_variant_get(F.get(F.get(F.col(out), F.lit(1)), F.lit(0)), "$", "string")
    return df.withColumn(out, F.when(end == mark, F.get(F.col(out), F.lit(0))))


def is_json_object_text(text: Column) -> Column:
    """True when a text that parsed as JSON is an object (starts with '{')."""
    return text.rlike(r"^[ \t\n\r]*\{")


def field(record: Column, key: str) -> Column:
    """The VARIANT under ``key``: SQL null when absent, VOID for JSON null."""
    return F.variant_get(record, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT: VOID, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, ARRAY<...> or OBJECT<...>; null for SQL null."""
    return F.schema_of_variant(value)


def is_number(k: Column) -> Column:
    return k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_falsy(value: Column, k: Column, text: Column) -> Column:
    """Python truthiness of a decoded JSON value: absent, null, false, any
    numeric zero, "", [] and {} are falsy; "0", " " and "{}" are not. ``text`` is ``as_string(value)``."""
    return (
        value.isNull()
        | (k == "VOID")
        | ((k == "BOOLEAN") & ~F.try_variant_get(value, "$", "boolean"))
        | (is_number(k) & (as_double(value) == 0))
        | ((k == "STRING") & (text == ""))
        | (k.startswith("ARRAY") & (F.to_json(value) == "[]"))
        | (k == "OBJECT<>")
    )


def json_text(value: Column) -> Column:
    """JSON text of a VARIANT value (strings quoted, null as 'null')."""
    return F.to_json(value)
