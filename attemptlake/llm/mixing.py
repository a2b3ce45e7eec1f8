"""Mix sources to target weights by choosing how often each document is taken.

A source's target over its size is the number of copies that each of its
documents should be taken on average. The whole part is certain; the fraction is
settled by pivotal rounding: two documents with open fractions exchange words at
random until one of them is fully in or fully out, and the other meets the next
document. Each exchange keeps the number of words taken, and on average each
document keeps its fraction. So a source ends within one document of its target.

Documents are settled in groups of bounded size. A group leaves at most one open
document, and the open ones of many groups form the groups of the next level,
down to one per source. A source that holds most of the corpus is thus spread
over as many tasks as its documents fill. The first group of each source waits for
the last level: the last open document can be a very long one, and only among many
others are there some to switch that make up for it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.config import write_scratch

WORDS = r"[^\x20\x09-\x0D]+"
#: Source weights in order of the source's name, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix over words in the corpus.
SHARE = 1.5
#: No source, and so no document, is taken more often than this.
MOST_COPIES = 2
#: Documents that one task settles together.
GROUP = 4096

ROW = "doc_id bigint, source string, size bigint, group_no bigint, copies bigint, fraction double"


def source_targets(sizes: list[int]) -> list[float]:
    """Words to take from each source, given sizes in order of the source names.

    Sources share the mix by weight. What a source cannot give within
    ``MOST_COPIES`` is shared again among the others, until none is over."""
    target = [0.0] * len(sizes)
    weight = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    left, free = SHARE * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if unit * weight[i] > MOST_COPIES * sizes[i]}
        for i in full or free:
            target[i] = float(MOST_COPIES * sizes[i]) if full else unit * weight[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        free -= full
    return target


def _settle(sizes: np.ndarray, fractions: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Fractions after pivotal rounding; at most one stays open, none if ``last``."""
    result = fractions.copy()
    draws = random.random(len(sizes) + 1)
    held = -1
    for i in range(len(sizes)):
        if not 0 < result[i] < 1:
            continue
        if sizes[i] == 0:
            result[i] = draws[i] < result[i]
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        up = min((1 - result[a]) * sizes[a], result[b] * sizes[b])
        down = min(result[a] * sizes[a], (1 - result[b]) * sizes[b])
        moved = up if draws[i] * (up + down) < down else -down
        for at, words in ((a, moved), (b, -moved)):
            share = result[at] + words / sizes[at]
            result[at] = round(share) if abs(share - round(share)) < 1e-9 else share
        held = next((x for x in (a, b) if 0 < result[x] < 1), -1)
    if last and held >= 0:
        result[held] = draws[-1] < result[held]
        _land(sizes, fractions, result)
    return result


def _land(sizes: np.ndarray, fractions: np.ndarray, result: np.ndarray) -> None:
    """Make up for the last document, which was settled alone.

    Goes from large to small documents and switches those that fit into what is
    missing or over, so that a source of few documents also meets its target."""
    missing = float(((fractions - result) * sizes).sum())
    for i in np.argsort(-sizes, kind="stable"):
        switch = 1 - 2 * result[i]
        if 0 < fractions[i] < 1 and 0 < sizes[i] * switch * np.sign(missing) <= abs(missing):
            result[i] += switch
            missing -= switch * sizes[i]


def choose_copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    One row comes back for each row given: ``doc_id``, ``source``, ``size``
    (words; none for a null text), ``source_size``, ``target`` (words to take
    from its source) and ``copies``. Rows without a source are a source of their
    own, the last one. Documents without words are taken once. The draws depend
    on the rows alone, so reruns agree. One row per source passes the driver."""
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sized = write_scratch(sized, "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in found])
    sources = spark.createDataFrame(
        [(r["source"], r["size"], t, t / r["size"] if r["size"] else 1.0, -(-r["rows"] // GROUP)) for r, t in zip(found, targets)],
        "of_source string, source_size bigint, target double, each double, groups bigint",
    )
    to_source = F.col("source").eqNullSafe(F.col("of_source"))
    rows = sized.join(F.broadcast(sources), to_source).select(
        "doc_id", "source", "size",
        F.pmod(F.xxhash64("doc_id", "size"), F.col("groups")).alias("group_no"),
        F.floor("each").alias("copies"),
        F.when(F.col("size") > 0, F.col("each") - F.floor("each")).otherwise(F.lit(0.0)).alias("fraction"),
    ).withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(F.lit(1)))
    groups, settled = max([-(-r["rows"] // GROUP) for r in found], default=1), []
    while groups > 1:
        level = write_scratch(_level(rows.where("group_no > 0"), last=False), "mix")
        settled.append(level.where("fraction = 0"))
        still_open = level.where("fraction > 0").withColumn("group_no", F.floor(F.col("group_no") / GROUP))
        rows = rows.where("group_no = 0").unionByName(still_open)
        groups = -(-groups // GROUP)
    settled.append(write_scratch(_level(rows, last=True), "mix"))
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole.join(F.broadcast(sources), to_source).select("doc_id", "source", "size", "source_size", "target", "copies")


def _level(rows: DataFrame, last: bool) -> DataFrame:
    def settle(table: pa.Table) -> pa.Table:
        # A fixed order, so that reruns draw alike.
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        size, fraction = table["size"].to_numpy(), table["fraction"].to_numpy()
        name = f"{table['source'][0].as_py()}/{table['group_no'][0].as_py()}/{len(table)}/{last}"
        result = _settle(size, fraction, np.random.default_rng(zlib.crc32(name.encode())), last)
        table = table.set_column(4, "copies", pa.array(table["copies"].to_numpy() + (result == 1)))
        return table.set_column(5, "fraction", pa.array(np.where(result == 1, 0.0, result)))

    return rows.groupBy("source", "group_no").applyInArrow(settle, ROW)


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated or left out as the mix takes it.

    All columns stay. Rows that share an id are taken alike; rows without an id
    are taken once."""
    copies = choose_copies(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.min("copies").alias("copies"))
    numbered = copies.select("mixed_id", F.struct("copies").alias("mixed"))
    joined = docs.join(numbered, docs["doc_id"] == numbered["mixed_id"], "left")
    times = F.coalesce(numbered["mixed.copies"], F.lit(1)).cast("int")
    repeated = joined.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), times)).alias("mixed_copy"))
    return repeated.drop("mixed_copy")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each of them."""
    chosen = choose_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
