"""Columnar splitting and hashing of words inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

#: Rows that Spark hands to a task's Python at once. Texts may be long, and the
#: default of 10,000 would hold much memory on both sides.
BATCH_ROWS = 2_000
#: Text in such a batch. Some batches hold many long texts.
BATCH_BYTES = 8 << 20
#: Text handled at once in a task; bounds its memory, never what is processed.
CHUNK_BYTES = 4 << 20


def text_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that passes texts to Python in small batches."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(sizes))
    start = 0
    for end in ends.tolist():
        if end > start:
            yield batch.slice(start, end - start)
            # Workers live on after a task and would keep what they once used.
            pa.default_memory_pool().release_unused()
        start = end


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and the offset at which each text's words start.

    Words are runs of characters other than space, tab, newline, vertical tab,
    form feed and carriage return, with A-Z in lower case if ``lower``. Null is no
    text."""
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, offsets = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
    real = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return flat.filter(real).dictionary_encode(), kept[offsets]


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of every word."""
    digest = xxhash.xxh3_64_intdigest
    each = np.fromiter(
        (digest(w) for w in words.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(words.dictionary)
    )
    return each[words.indices.to_numpy()] if len(each) else each


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none."""
    words, start = split_words(texts)
    hashes = hash_words(words)
    factor = np.uint64(0x9E3779B97F4A7C15)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            total = mix(total * factor + part)
        return total

    runs = max(0, len(hashes) - width + 1)
    rolled = joined([hashes[i : i + runs] for i in range(width)]) if runs else hashes[:0]
    for a, b in zip(start[:-1].tolist(), start[1:].tolist()):
        if b - a >= width:
            one = np.sort(rolled[a : b - width + 1])
            yield one[np.append(True, one[1:] != one[:-1])]
        elif b > a:
            yield joined([hashes[i : i + 1] for i in range(a, b)])
        else:
            yield hashes[:0]
