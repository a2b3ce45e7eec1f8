"""Compress vectors to short codes with one small codebook for each part of a vector.

Vectors become integers and are cut into equal parts. Every part position has a
codebook, and a part's code is the index of its nearest entry. The codebooks are
fitted by Lloyd's method: assign all parts, move each entry to the mean of its
parts, repeat.

Later assignments do little work. A part keeps the exact distance to its entry. If
that entry stayed where it was, every other entry that stayed is still no nearer,
so only the moved ones are compared. Parts whose own entry moved compare all.
Integers make distances, ties and means exact, however Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.config import new_work_dir, remove_work_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Scaled components are held within this, so that distances fit into 64 bits.
LARGEST = 1 << 26

ASSIGNED = "vec_id bigint, label int, units array<int>, codes array<int>, distances array<bigint>"
SUMS = "part int, entry int, parts bigint, total array<bigint>"


@dataclass
class Codes:
    """``rows``: ``vec_id``, ``label``, ``codes`` and ``error`` of each vector.
    ``books``: for each part the entries, one a row."""

    rows: DataFrame
    books: list[np.ndarray]


def _scaled(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components, as integers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    low, high = F.lit(-float(LARGEST)), F.lit(float(LARGEST))
    units = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, low), high)).cast("int"))
    return vectors.where(finite).select("vec_id", F.col("label").cast("int").alias("label"), units.alias("units"))


def _matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _cuts(length: int, parts: int) -> list[slice]:
    """The part positions of a vector; equal ones if the length allows it."""
    ends = [length * p // parts for p in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def nearest_entries(
    own: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (a row of ``own``) and its squared distance.

    ``code`` and ``distance`` are those for the codebook before ``moved`` entries
    changed. Ties go to the lower index."""
    stale = moved[code]
    rescan = np.flatnonzero(stale)
    code = np.where(stale, len(book), code)
    distance = np.where(stale, np.iinfo(np.int64).max, distance)
    for index, entry in enumerate(book):
        rows = slice(None) if moved[index] else rescan
        apart = own[rows] - entry
        square = np.einsum("ij,ij->i", apart, apart)
        nearer = (square < distance[rows]) | ((square == distance[rows]) & (index < code[rows]))
        distance[rows] = np.where(nearer, square, distance[rows])
        code[rows] = np.where(nearer, index, code[rows])
    return code, distance


def _assign(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], moved: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        units = _matrix(batch["units"])
        known = "codes" in batch.schema.names
        codes = _matrix(batch["codes"]) if known else np.zeros((len(batch), len(books)), np.int64)
        distances = _matrix(batch["distances"]) if known else np.zeros_like(codes)
        for p, cut in enumerate(_cuts(units.shape[1], len(books))):
            codes[:, p], distances[:, p] = nearest_entries(units[:, cut], books[p], moved[p], codes[:, p], distances[:, p])
        ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(books))
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], batch["units"],
             pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))],
            ["vec_id", "label", "units", "codes", "distances"],
        )


def _sum_parts(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the parts of each entry, once for a task."""
    count = [np.zeros(len(b), np.int64) for b in books]
    total = [np.zeros_like(b) for b in books]
    for batch in batches:
        if not len(batch):
            continue
        units, codes = _matrix(batch["units"]), _matrix(batch["codes"])
        for p, cut in enumerate(_cuts(units.shape[1], len(books))):
            order = np.argsort(codes[:, p], kind="stable")
            used, first = np.unique(codes[order, p], return_index=True)
            total[p][used] += np.add.reduceat(units[order, cut], first, axis=0)
            count[p] += np.bincount(codes[:, p], minlength=len(books[p]))
    rows = [(p, e, int(count[p][e]), total[p][e].tolist()) for p in range(len(books)) for e in np.flatnonzero(count[p]).tolist()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
        ["part", "entry", "parts", "total"],
    )


def _means(assigned: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after every used entry moved to the mean of its parts."""
    sums = assigned.select("units", "codes").mapInArrow(partial(_sum_parts, books=books), SUMS)
    sums = sums.select("part", "entry", "parts", F.posexplode("total").alias("at", "total"))
    new = [b.copy() for b in books]
    # One row for each component of each entry: the size of the codebooks.
    for r in sums.groupBy("part", "entry", "at").agg(F.sum("parts").alias("parts"), F.sum("total").alias("total")).collect():
        new[r.part][r.entry, r.at] = r.total // r.parts
    return new


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Fit the codebooks on all ``vectors`` and code every one of them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The codebooks start as the parts of the vectors with the smallest
    ``vec_id`` (null ids last, then by components); with fewer vectors than
    ``entries`` they have that many entries. Vectors that are null or hold a null or
    non-finite number take no part, nor do those of another length than most. Rows
    that repeat an id count each. Components beyond 16,384 count as 16,384.

    Every assignment is a table in the shared folder, so a lost executor costs one
    round at most; the table before it is then deleted."""
    spark = vectors.sparkSession
    scaled = _scaled(vectors)
    usual = scaled.groupBy(F.size("units").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        none = spark.createDataFrame([], "vec_id bigint, label int, codes array<int>, error bigint")
        return Codes(none, [])
    state = scaled.where(F.size("units") == usual["length"])
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).collect()
    start = np.array([r.units for r in first], np.int64).reshape(len(first), -1)
    books = [start[:, cut] for cut in _cuts(usual["length"], parts)]
    moved, path = [np.ones(len(b), bool) for b in books], None
    for step in range(rounds + 1):
        done, path = path, new_work_dir(spark, "vector-codes")
        state.mapInArrow(partial(_assign, books=books, moved=moved), ASSIGNED).write.parquet(path)
        state = spark.read.schema(ASSIGNED).parquet(path)
        if done:
            remove_work_dir(spark, done)
        if step < rounds:
            new = _means(state, books)
            moved = [(a != b).any(axis=1) for a, b in zip(books, new)]
            books = new
            if not any(m.any() for m in moved):
                # Further rounds would change nothing.
                break
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, x: total + x)
    return Codes(state.select("vec_id", "label", "codes", error.alias("error")), books)


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every one of the ``embeddings``, its error and its label's error.

    ``label_error`` sums the errors of all vectors with the same label. Its table has
    a row for each label; Spark broadcasts it if it turns out small and otherwise
    splits the rows of very frequent labels."""
    coded = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    by_label = coded.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books_digest(coded.books)).alias("codebooks_sha256")
    )
