"""Pick or drop the rows of a wide table whose id is in a long list of ids.

A join would shuffle every row with its text, although most ids are on one side
only. So a bitmap of the listed ids' hashes goes ahead: a row whose bit is not set
is surely not listed and stays where it is. Only the others are joined. The
bitmap has a fixed size, so it can be broadcast however long the list is; a fuller
one sorts out fewer rows but changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the bitmap, a power of two: one MB in all.
WORDS = 1 << 17


def _word(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6).bitwiseAND(WORDS - 1)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int"))


def _marked(table: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, Column, DataFrame]:
    """``table`` beside the bitmap, whether a row may be listed, and the ids."""
    ids = ids.select(F.col(ids.columns[0]).alias("listed_id")).where("listed_id is not null").distinct()
    bitmap = ids.groupBy(_word(F.col("listed_id")).alias("bitmap_word")).agg(F.bit_or(_bit(F.col("listed_id"))).alias("bitmap_bits"))
    beside = table.join(F.broadcast(bitmap), _word(table[column]) == F.col("bitmap_word"), "left")
    may = table[column].isNotNull() & (F.coalesce("bitmap_bits", F.lit(0)).bitwiseAND(_bit(table[column])) != 0)
    return beside, may, ids


def rows_listed(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` is in the one column of ``ids``."""
    beside, may, ids = _marked(table, column, ids)
    maybe = beside.where(may).select(*(table[c] for c in table.columns))
    return maybe.join(ids, maybe[column] == ids["listed_id"], "left_semi")


def rows_not_listed(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` is null or not in the one column of ``ids``."""
    beside, may, ids = _marked(table, column, ids)
    surely, maybe = (beside.where(w).select(*(table[c] for c in table.columns)) for w in (~may, may))
    return surely.unionByName(maybe.join(ids, maybe[column] == ids["listed_id"], "left_anti"))
