"""Nearest vectors through a forest of hash prefixes.

Every tree gives a vector a long hash: one bit for each of its random directions,
telling on which side the vector lies. A tree is its hashes in sorted order, so
all vectors that share a prefix are adjacent. A query goes down to its longest
matching prefix in every tree, then up in all trees at once, a bit at a time. It
takes in the vectors with the shared prefix until there are enough candidates,
and their exact distances decide.

Vectors are dealt to blocks by their id, each with a forest of its own, and the
queries, a small share of the vectors, visit every block. How many candidates a
search needs depends on how clustered the vectors are. So each block measures it:
some of its own vectors search for neighbours that are known by brute force, and
the smallest sufficient number is used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
TREES = 12
BITS = 32
#: Vectors in a block, and queries that visit it at once.
BLOCK = 8192
QUERY_BLOCK = 4096
#: Share of true neighbours that a block's own probes must find.
RECALL = 0.97
PROBES = 48

FOUND = "query_id bigint, vec_id bigint, score double"


class PrefixForest:
    def __init__(self, vectors: np.ndarray, seed: int = 17):
        random = np.random.default_rng(seed)
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.directions = random.standard_normal((TREES, vectors.shape[1], BITS))
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """A hash of ``BITS`` bits for every tree and vector."""
        place = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors - self.centre) @ d > 0) @ place for d in self.directions])

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that share the longest prefixes with ``query``, ``wanted`` at least."""
        own = self.hash(query[None])[:, 0]
        for up in range(BITS + 1):
            low = (own >> np.uint64(up)) << np.uint64(up)
            high = low + (np.uint64(1) << np.uint64(up))
            spans = [(np.searchsorted(s, a), np.searchsorted(s, b)) for s, a, b in zip(self.sorted, low, high)]
            if sum(b - a for a, b in spans) >= min(wanted, len(self.vectors)):
                found = np.unique(np.concatenate([o[a:b] for o, (a, b) in zip(self.order, spans)]))
                if len(found) >= min(wanted, len(self.vectors)):
                    return found
        return np.arange(len(self.vectors))

    def enough(self, k: int) -> int:
        """The number of candidates with which probes find ``RECALL`` of their neighbours."""
        n = len(self.vectors)
        probes = np.unique(np.linspace(0, n - 1, min(n, PROBES)).astype(int))
        true = [np.argsort(distances(self.vectors, self.vectors[p]), kind="stable")[: k + 1] for p in probes]
        wanted = 4 * k
        while wanted < n:
            hits = [np.isin(t, self.candidates(self.vectors[p], wanted)).mean() for p, t in zip(probes, true)]
            if np.mean(hits) >= RECALL:
                return wanted
            wanted = int(wanted * 1.6)
        return n


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _search(key: tuple, queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of one block for one block of queries."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(block):
        ids, vectors = block["vec_id"].to_numpy(), _matrix(block["embedding"])
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only the smallest ids can be among the nearest.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by = np.lexsort((ids, same))
        first = np.searchsorted(same[by], same[by])
        keep = np.sort(by[np.arange(len(by)) - first <= k])
        ids, vectors = ids[keep], vectors[keep]
        forest = PrefixForest(vectors)
        wanted = forest.enough(k)
        for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["embedding"])):
            found = forest.candidates(query, wanted)
            found = found[ids[found] != query_id]
            far = distances(vectors[found], query)
            best = np.lexsort((ids[found], far))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], far[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest of each query.

    Both tables have ``vec_id`` and ``embedding``, other columns are ignored;
    ``score`` is the Euclidean distance, ties go to the smaller ``vec_id``, and a
    query does not find its own id. Vectors that are null, empty, zero or hold a
    null or non-finite number take no part, nor do those without an id or of
    another length than most. Rows that repeat an id count once."""
    vectors, length = _sound(vectors), None
    queries = _sound(queries)
    usual = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    rows = usual["count"] if usual else 0
    vectors, queries = (t.where(F.size("embedding") == length) for t in (vectors, queries))
    blocks, query_blocks = -(-rows // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        visits = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return table.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), visits.alias(other))

    asked = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    held = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    found = asked.cogroup(held).applyInArrow(lambda key, q, v: _search(key, q, v, k), FOUND)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _sound(table: DataFrame) -> DataFrame:
    """Rows whose vector can be compared, one for each id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of each one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
