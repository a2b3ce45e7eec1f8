"""Stable shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone: no table
of ranges has to be kept or shared. With one more shard, only the documents that
belong into the new one move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Parts in which the documents of a shard are numbered, each by its own task.
PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key.

    A key starts in shard 0 and jumps ahead; the next jump's target is drawn from
    a generator that the key seeds. The last target below ``shards`` is its shard."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a 64-bit integer key; null keys belong to shard 0."""

    @F.arrow_udf("int")
    def jump(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))

    return F.when(key.isNull(), F.lit(0)).otherwise(jump(F.coalesce(F.xxhash64(key), F.lit(0))))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each row gives
    ``doc_id``, ``size`` (bytes of the text and one more), ``text_crc32``, ``law``
    (``key``: id and shard count decide), ``shard``, ``slot`` (0, 1, 2, ... within
    the shard) and ``grown_shard``, its shard with one more. A null text counts
    as empty; rows that repeat an id share its shard and get slots of their own."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(PARTS)).alias("part"),
    )
    # Slots go part by part: a part starts where the ones before it end.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    # At most shards * PARTS rows of three numbers.
    return numbered.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard"
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards."""
    return shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
