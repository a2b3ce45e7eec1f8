"""Exact similarity join of documents by the Jaccard index of their word n-grams.

Think of a sparse matrix with a row for each distinct n-gram set and a column
for each n-gram. The overlaps of all sets are its product with its transpose.
The product is taken in blocks of columns, and sizes decide how much of it is
needed:

* The columns have one fixed order, frequent n-grams last. A set that overlaps
  another by the required share must meet it among its first few columns, so
  the first block holds only those entries.
* A pair of sets counts at the first column where it meets. It goes when its
  sizes, or all columns that can still follow, stay below the required overlap.
* The remaining pairs are multiplied over columns merged into a few bins. Sets
  differ by at least the difference of their counts per bin, so most pairs that
  merely share a passage go here, at the cost of one KB for each set.
* What is left is multiplied over all columns, which gives exact counts.

Links are only needed until every group hangs together. So each set is first
compared with a single other set under its rarest shared n-grams; after that,
only pairs of sets in different groups are multiplied. A group of a million near
copies thus needs about as many comparisons as it has members, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attemptlake.config import write_scratch
from attemptlake.llm.components import connected_components
from attemptlake.llm.membership import rows_listed, rows_not_listed
from attemptlake.llm.words import chunks, shingle_sets, text_batches

#: N-grams that are put last in the order of columns, at most (8 bytes each). It
#: bounds what is broadcast; results are the same for any choice of them.
FREQUENT = 1 << 17
#: Hashes counted together in a task.
COUNTED = 1 << 20
#: Members of a large group that a set outside it is compared with at first.
MEMBERS = 16
#: Bins that all columns are merged into, a power of two.
BINS = 1 << 10


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """The n-grams that most documents hold, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            gram, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(gram[n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

        for batch in batches:
            for part in chunks(batch, "text"):
                held.extend(shingle_sets(part["text"], width))
                size += sum(map(len, held[-len(part) :]))
                if size > COUNTED:
                    yield repeated()
                    held, size = [], 0
        yield repeated()

    top = (
        docs.select("text")
        .mapInArrow(count, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .where("n >= 10")
        .orderBy(F.desc("n"), "gram")
        .limit(FREQUENT)
        .toArrow()
    )
    return top["gram"].to_numpy()[::-1].copy().view(np.uint64)


def _first_block(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's set size, digest, counts per bin and entries of the first block."""
    order = np.argsort(frequent)
    known = frequent[order]
    for batch in batches:
        for part in chunks(batch, "text"):
            sizes, digests, bins, columns = [], [], [], []
            for grams in shingle_sets(part["text"], width):
                n = len(grams)
                sizes.append(n)
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest())
                # Counts stop at 255, which can only make two sets look more alike.
                counts = np.bincount((grams % np.uint64(BINS)).astype(np.int64), minlength=BINS)
                bins.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                take = n - -(-percent * n // 100) + 1 if n else 0
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    late = known[at] == grams
                    ranks = np.where(late, order[at] + 1, 0)
                    grams = grams[np.argsort(ranks, kind="stable")] if late.any() else grams
                columns.append(grams[:take].view(np.int64))
            offsets = np.cumsum([0, *map(len, columns)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *columns])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bins, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["doc_id", "n", "digest", "bins", "grams"],
            )


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = [s.tobytes() for s in shingle_sets(part["text"], width)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "grams"])


def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    def read(grams: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(grams.as_buffer(), dtype=np.uint64)

    return pa.array([len(np.intersect1d(read(a), read(b), assume_unique=True)) for a, b in zip(left, right)], pa.int64())


def _difference(left: pa.Array, right: pa.Array) -> pa.Array:
    """The least number of n-grams by which sets with these counts per bin differ."""

    def read(bins: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(bins.to_pylist()), dtype=np.uint8).reshape(-1, BINS).astype(np.int16)

    return pa.array(np.abs(read(left) - read(right)).sum(axis=1, dtype=np.int64))


def _links(pairs: DataFrame, table: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    pairs = write_scratch(pairs, "pairs")
    near = pairs
    for k in "ab":
        binned = rows_listed(table.select("doc_id", "n", "bins"), "doc_id", pairs.select(k))
        near = near.join(binned.toDF(k, f"n_{k}", f"bins_{k}"), k)
    difference = F.arrow_udf(_difference, "bigint")("bins_a", "bins_b")
    near = near.select("a", "b", difference.alias("apart"), (F.col("n_a") + F.col("n_b")).alias("sizes"))
    near = near.where(F.col("apart") * (100 + percent) <= F.col("sizes") * (100 - percent))
    pairs = write_scratch(near.select("a", "b").distinct(), "near-pairs")

    overlap = F.arrow_udf(_overlap, "bigint")
    wanted = rows_listed(docs, "doc_id", pairs.select("a").union(pairs.select("b")))
    sets = write_scratch(wanted.mapInArrow(partial(_whole_sets, width=width), "doc_id bigint, grams binary"), "sets")
    a, b = (sets.select(F.col("doc_id").alias(k), F.col("grams").alias(f"grams_{k}")) for k in "ab")
    size_a, size_b = (F.octet_length(f"grams_{k}") / 8 for k in "ab")
    return (
        pairs.join(a, "a").join(b, "b")
        .select("a", "b", overlap("grams_a", "grams_b").alias("both"), (size_a + size_b).alias("sizes"))
        .where(F.col("both") * 100 >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's
    set holds its distinct runs of ``width`` words (A-Z lower-cased, split at
    white space), or its whole word sequence if that is shorter. Two documents
    link when the sets share at least ``percent`` of their union.
    ``component_id`` is the smallest id that links reach, the own id included.
    Documents without words link with nothing; rows without an id get a null
    component; rows that repeat an id and its text get equal results."""
    docs = text_batches(docs).select("doc_id", "text")
    block = partial(_first_block, width=width, percent=percent, frequent=_frequent(docs, width))
    table = write_scratch(
        docs.mapInArrow(block, "doc_id bigint, n bigint, digest binary, bins binary, grams array<bigint>"), "ngram-sets"
    )
    # Equal sets are one row of the matrix, named by their smallest document.
    rows = table.where("n > 0 and doc_id is not null")
    rows = rows.groupBy("digest", "n").agg(F.min("doc_id").alias("id"))
    others = table.where("n > 0 and doc_id is not null").select("doc_id", "digest", "n").join(rows, ["digest", "n"])
    named = rows_not_listed(table.where("n > 0 and doc_id is not null"), "doc_id", others.where("doc_id > id").select("doc_id"))
    entries = named.select(F.col("doc_id").alias("id"), "n", F.posexplode("grams").alias("at", "gram"))
    # A column with one entry adds nothing to the product.
    shared = entries.groupBy("gram").count().where("count > 1")
    entries = write_scratch(entries.join(shared.select("gram"), "gram"), "first-block")

    # In large columns every set first meets one other, then those still apart from
    # a large group meet several of its members. Last, whatever is left meets.
    links = _links(_first_pairs(entries), table, docs, width, percent)
    for further in (_sampled_pairs, partial(_crossing_pairs, percent=percent)):
        groups = connected_components(links)
        mixed = _mixed_columns(entries, groups)
        # A group's earlier links are as good as one from each member to its first.
        links = groups.toDF("a", "b").unionByName(_links(further(mixed), table, docs, width, percent))
    groups = connected_components(links)

    named = rows.join(groups, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return table.join(named, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _first_pairs(entries: DataFrame) -> DataFrame:
    """Sets in large columns, each with one other set.

    Near copies mostly choose the same column, and so the same partner."""
    hubs = entries.groupBy("gram").agg(F.min_by("id", F.xxhash64("id")).alias("hub"), F.count("*").alias("n"))
    large = hubs.where(F.col("n") >= MEMBERS).drop("n")
    own = entries.join(large, "gram").groupBy("id").agg(F.min_by("hub", F.xxhash64("gram")).alias("hub"))
    return own.where("id <> hub").select(*_pair("id", "hub")).distinct()


def _mixed_columns(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of columns where several groups meet, with the largest one there.

    Only these entries, and those after the first block, can be shared with a set
    of another group. ``rest`` counts the set's entries from the column on,
    ``whole_rest`` all its n-grams from there on, and ``last`` and ``last_but_one``
    are the columns of the two entries before it."""
    entries = entries.join(groups, F.col("id") == F.col("node"), "left").select(
        "gram", "id", "n", "at", F.coalesce("component", "id").alias("group")
    )
    sizes = entries.groupBy("gram", "group").count()
    largest = sizes.groupBy("gram").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.max("count").alias("main_size"), F.count("*").alias("groups")
    )
    mixed = entries.join(largest.where("groups > 1").drop("groups"), "gram")
    own = Window.partitionBy("id")
    ordered = own.orderBy("at")
    mixed = mixed.select(
        "*", F.lag("gram").over(ordered).alias("last"), F.lag("gram", 2).over(ordered).alias("last_but_one"),
        (F.count("*").over(own) - F.row_number().over(ordered) + 1).alias("rest"), (F.col("n") - F.col("at")).alias("whole_rest"),
    )
    return write_scratch(mixed.drop("at"), "mixed")


def _sampled_pairs(mixed: DataFrame) -> DataFrame:
    """Sets outside a large group, each with up to ``MEMBERS`` of its members."""
    large = mixed.where(F.col("main_size") >= MEMBERS)
    own = large.where("group <> main").groupBy("id").agg(F.min_by("gram", F.xxhash64("gram")).alias("gram"))
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(MEMBERS))
    members = large.where("group = main").groupBy("gram", part).agg(F.min_by("id", F.xxhash64("id", "gram")).alias("member"))
    return own.join(members, "gram").select(*_pair("id", "member")).distinct()


def _meetings(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that the first block cannot rule out.

    Sets that share a passage meet in many columns. Only their first meeting counts:
    there, all that they share is still to come. Most later ones are known by a
    column that both had shortly before."""
    # In each column the largest group needs no comparison with itself, so only
    # the other sets look for partners there.
    held = ("id", "n", "group", "rest", "whole_rest", "last", "last_but_one")
    a = mixed.where(F.col("group") != F.col("main")).select("gram", *(F.col(c).alias(f"{c}_a") for c in held))
    b = mixed.select("gram", "main", *(F.col(c).alias(f"{c}_b") for c in held))
    # Shared n-grams up to the end of the shorter block are entries of both sets. Those
    # after it lie behind the block of one of them.
    behind = F.ceil(F.greatest("n_a", "n_b") * percent / 100) - 1
    most = F.least(F.least("rest_a", "rest_b") + behind, "whole_rest_a", "whole_rest_b")
    close = most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    once = (F.col("group_b") == F.col("main")) | (F.col("id_a") < F.col("id_b"))
    before = [F.col(f"{x}_a") == F.col(f"{y}_b") for x in held[-2:] for y in held[-2:]]
    met = F.coalesce(reduce(or_, before), F.lit(False))
    pairs = a.join(b, "gram").where((F.col("group_a") != F.col("group_b")) & once & close & ~met)
    return pairs.select(*_pair("id_a", "id_b"))


def _crossing_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    return _meetings(mixed, percent).distinct()


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-equal ``documents``: sets of 4 words that share 85 %."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), width=4, percent=85)


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest id, of each group of similar ones.

    All columns stay. Documents without words or without an id stay too, and rows
    that share an id stay or go together."""
    groups = similar_documents(docs, width, percent)
    return rows_not_listed(docs, "doc_id", write_scratch(groups.where("component_id < doc_id").select("doc_id"), "copies"))
