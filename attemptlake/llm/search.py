"""Exact top-k search by BM25 over inverted indexes with block maxima.

Word counts of the whole corpus are gathered first. Each task then turns the
documents it reads into shards: word lists, without the texts. Every block of
queries meets every shard, with weights from those global counts, so scores of
different shards compare. A block's term maxima bound every score in it, and
blocks that cannot reach the k best found so far are skipped. The shards' best
are merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attemptlake.llm.blockmax import BlockMaxIndex
from attemptlake.llm.words import chunks, hash_words, split_words, text_batches

K1, B = 1.2, 0.75
RESULTS = 10
#: Documents in a shard (at most 65,536), and queries that visit it at once.
SHARD = 8192
QUERY_BLOCK = 4096
#: Blocks of queries that a task holds while shards pass by.
TOGETHER = 4
#: Word occurrences counted together in a task.
COUNTED = 1 << 20
#: Entries in a shard's word lists. A single batch may exceed it.
ENTRIES = 3 << 20

FOUND = "query_id bigint, doc_id bigint, score double"
SHARDS = "ids binary, length binary, term binary, lists binary, docs binary, counts binary"
BLOCKS = "block int, query binary, lengths binary, asked binary, flat binary, idf binary"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs with their counts, and each row's word count."""
    words, start = split_words(texts)
    length = np.diff(start)
    codes = words.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(length)), length)
    cell, count = np.unique(row * max(1, len(words.dictionary)) + codes, return_counts=True)
    known = hash_words(pa.DictionaryArray.from_arrays(pa.array(np.arange(len(words.dictionary), dtype=np.int32)), words.dictionary))
    row, code = np.divmod(cell, max(1, len(words.dictionary)))
    return row, known[code].view(np.int64), count, length


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term, added up within the task."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        term, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])

    for batch in batches:
        for part in chunks(batch, "text"):
            held.append(_terms(part["text"])[1])
            size += len(held[-1])
            if size > COUNTED:
                yield counted()
                held, size = [], 0
    yield counted()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            row, term, _, _ = _terms(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), pa.array(term)], ["query_id", "term"])


def _packed(**columns: np.ndarray) -> pa.RecordBatch:
    """One row that holds whole columns as bytes."""
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns.values()], list(columns))


def _index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word lists of the task's documents, up to ``SHARD`` documents or ``ENTRIES`` entries in a row."""
    held, docs, size = [], 0, 0

    def packed() -> pa.RecordBatch:
        row, term, count, length, ids = map(np.concatenate, zip(*held))
        by = np.argsort(ids, kind="stable")
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        row = place[row].astype(np.uint16)
        order = np.lexsort((row, term))
        term = term[order]
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        lists = np.diff(np.append(first, len(term))).astype(np.int32)
        return _packed(ids=ids[by], length=length[by], term=term[first], lists=lists, docs=row[order], counts=count[order])

    for batch in batches:
        for part in chunks(batch, "text"):
            row, term, count, length = _terms(part["text"])
            if held and (docs + len(part) > SHARD or size + len(term) > ENTRIES):
                yield packed()
                held, docs, size = [], 0, 0
            held.append(((row + docs).astype(np.int32), term, count.astype(np.int32), length, part["doc_id"].to_numpy()))
            docs, size = docs + len(part), size + len(term)
    if held:
        yield packed()


def _pack_queries(key: tuple, asked: pa.Table) -> pa.Table:
    """The terms of one block of queries: numbers of its distinct terms, query by query."""
    query, term, idf = (asked[c].to_numpy() for c in ("query_id", "term", "idf"))
    order = np.lexsort((term, query))
    ids, lengths = np.unique(query, return_counts=True)
    flat, first, number = np.unique(term, return_index=True, return_inverse=True)
    block = pa.array([key[0].as_py()], pa.int32())
    packed = _packed(query=ids, lengths=lengths, asked=number[order].astype(np.int32), flat=flat, idf=idf[first])
    return pa.Table.from_batches([packed]).add_column(0, "block", block)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query."""
    query, doc, score = map(np.concatenate, zip(*found))
    order = np.lexsort((doc, -score, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], doc[order][keep], score[order][keep]


def _search(batches: Iterator[pa.RecordBatch], mean_length: float, k: int) -> Iterator[pa.RecordBatch]:
    """The best of a task's documents for each query, from rows with a shard and a block of queries."""
    best = {}
    for batch in batches:
        for i in range(len(batch)):

            def column(name: str, kind: type) -> np.ndarray:
                return np.frombuffer(batch[name][i].as_buffer(), kind)

            ids, flat, term, lists = (column(*c) for c in (("ids", np.int64), ("flat", np.int64), ("term", np.int64), ("lists", np.int32)))
            at = np.minimum(np.searchsorted(flat, term), len(flat) - 1)
            wanted = flat[at] == term
            kept = np.repeat(wanted, lists)
            row, count = column("docs", np.uint16)[kept].astype(np.int64), column("counts", np.int32)[kept].astype(np.int64)
            weights = count * (K1 + 1) / (count + K1 * (1 - B + B * column("length", np.int64)[row] / mean_length))
            index = BlockMaxIndex(np.repeat(at[wanted], lists[wanted]), row, weights, len(flat), len(ids))
            asked, idf, ends = column("asked", np.int32), column("idf", np.float64), np.cumsum([0, *column("lengths", np.int64)])
            block = batch["block"][i].as_py()
            found = [best[block]] if block in best else []
            for query_id, start, end in zip(column("query", np.int64), ends[:-1], ends[1:]):
                terms = asked[start:end]
                doc, score = index.search(terms, idf[terms], k)
                found.append((np.full(len(doc), query_id), ids[doc], score))
            best[block] = _best(found, k)
    for found in best.values():
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "doc_id", "score"])


def search_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents of each query.

    Both tables have ``doc_id`` and ``text``; other columns are ignored. A query's
    terms are the distinct words of its whole text (A-Z lower-cased, split at
    white space). A query does not find itself; ties go to the smaller id.
    Documents that share no word with a query are not found, so null or empty
    texts neither find nor are found. Rows without an id take no part."""
    docs, queries = (t.select("doc_id", "text").where("doc_id is not null and text is not null") for t in (text_batches(docs), queries))
    size = docs.agg(F.count("*").alias("n"), F.avg(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("mean")).first()
    held = docs.select("text").mapInArrow(_document_counts, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    idf = F.log(1 + (size["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    shards, blocks = -(-size["n"] // SHARD) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    asked = (
        queries.mapInArrow(_query_terms, "query_id bigint, term bigint")
        .distinct()
        .join(held, "term")
        .select("query_id", "term", idf.alias("idf"), block)
        .groupBy("block")
        .applyInArrow(_pack_queries, BLOCKS)
        .repartition(-(-blocks // TOGETHER), "block")
    )
    # Both sides are dealt once. The product reads them again for each pair and stores no copies.
    tasks = min(shards, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    dealt = docs.mapInArrow(_index_documents, SHARDS).repartition(tasks)
    mean = size["mean"] or 1.0
    pairs = dealt.crossJoin(asked.hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(lambda rows: _search(rows, mean, k + 1), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    own = F.col("doc_id") == F.col("query_id")
    # The query itself is the first row with its id; those after it move up.
    seen = F.count_if(own).over(best.rowsBetween(Window.unboundedPreceding, 0))
    ranked = found.select("*", F.row_number().over(best).alias("place"), seen.alias("seen")).where(~(own & (F.col("seen") == 1)))
    rank = (F.col("place") - F.least("seen", F.lit(1))).cast("int").alias("rank")
    return ranked.select("query_id", rank, "doc_id", "score").where(F.col("rank") <= k)


def related_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 ``documents`` nearest in words to each one whose id is divisible by 100."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return search_documents(docs, docs.where(F.col("doc_id") % 100 == 0))
