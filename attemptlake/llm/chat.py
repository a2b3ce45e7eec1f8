"""Render logged conversations as chat training text, each history once.

A chat service logs the whole conversation again after every exchange, so most
logged conversations are beginnings of longer ones. Each conversation's turns get
rolling hashes of everything said so far. A conversation whose last hash also
occurs inside a longer one is a snapshot of that one, and an anti-join removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _turns(log: DataFrame) -> DataFrame:
    """Turns in order, with the hash of the conversation up to each of them.

    Every turn's hash covers its position, so the exclusive-or over the turns so
    far identifies their sequence. Two hashes make 128 bits."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    said = log.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    said = said.withColumn("at", F.row_number().over(order))
    parts = F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return said.select(
        "conv_id", "at", "role", "text",
        F.bit_xor(F.xxhash64("at", *parts)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(*parts, "at", F.lit(1))).over(so_far).alias("h2"),
    )


def longest_conversations(log: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of conversations that begin no longer one.

    Of equal conversations the smallest id stays."""
    prefixes = _turns(log).select("conv_id", "at", "h1", "h2")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("at", "h1", "h2")).alias("end"))
    distinct = last.groupBy("end.at", "end.h1", "end.h2").agg(F.min("conv_id").alias("conv_id"))
    # A prefix that some conversation goes beyond: its length is below that one's.
    passed = prefixes.join(last, "conv_id").where(F.col("at") < F.col("end.at")).select("at", "h1", "h2").distinct()
    return distinct.join(passed, ["at", "h1", "h2"], "left_anti").select("conv_id", F.col("at").alias("turns"))


def render_conversations(log: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and the rendered ``text`` of each maximal conversation.

    ``log`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns that are logged twice count once; turns of equal number go by
    role and text. A null role is written as ``user``, a null text as an empty
    one. Rows without ``conv_id`` belong to no conversation. The result is one
    text per conversation, so a conversation must fit into a row."""
    line = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n")
    )
    turns = _turns(log).select("conv_id", "at", line.alias("line"))
    whole = turns.join(longest_conversations(log), "conv_id").groupBy("conv_id", "turns")
    lines = F.array_sort(F.collect_list(F.struct("at", "line")))
    return whole.agg(F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("text"))


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All maximal ``conversations`` as chat text."""
    return render_conversations(spark.read.parquet(f"{source_dir}/conversations.parquet"))
