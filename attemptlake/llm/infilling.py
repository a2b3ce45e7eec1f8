"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix. The middle moves to
the end, and marks tell the pieces apart. Both places follow from the document's
id, so a rerun writes the same text.

Characters are handled in columns, a batch at a time. Texts become lists of
characters, and the flattened characters get their text's number and their place
in it. Each piece is then a filter, a regrouping into lists and a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.llm.words import chunks, text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those that stay plain, and of the others those that start with the suffix.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20
#: Characters taken apart at once. Longer texts are handled in several runs.
RUN = 1 << 20

FILLED = "doc_id bigint, n long, form string, prefix_chars long, middle_chars long, output string"


def _plan(docs: DataFrame) -> DataFrame:
    """Form and cuts of every document."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (h3 % 100 >= 100 - PLAIN_SHARE)
    n = F.char_length(text).cast("long")
    a, b = h1 % (n + 1), h2 % (n + 1)
    cuts = docs.select(
        "doc_id", text.alias("text"), n.alias("n"),
        F.when(plain, "plain").when(h4 % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm").alias("form"),
        F.least(a, b).alias("first"), F.greatest(a, b).alias("second"),
    )
    cut = F.col("form") != "plain"
    return cuts.select(
        "doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"), "text",
    )


def _runs(texts: pa.StringArray) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
    """The characters of all texts, as lists of at most ``RUN`` in all.

    With each list come the number of its text and the place of its first character
    there, as a long text continues in the next run."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    octets = np.frombuffer(data, np.uint8)[: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    # Every byte but the continuing ones of UTF-8 begins a character.
    begins = np.append(np.flatnonzero((octets[ends[0] :] & 0xC0) != 0x80) + ends[0], ends[-1]).astype(np.int32)
    start = np.searchsorted(begins, ends)
    for low in range(start[0], start[-1], RUN):
        high = min(low + RUN, start[-1])
        letters = pa.StringArray.from_buffers(high - low, pa.py_buffer(begins[low : high + 1]), data)
        own = np.arange(np.searchsorted(start, low, "right") - 1, np.searchsorted(start, high, "left"))
        edges = np.clip(start[own[0] : own[-1] + 2], low, high)
        yield pa.ListArray.from_arrays(pa.array(edges - low, pa.int32()), letters), own, np.maximum(low - start[own], 0)


def _grouped(values: pa.Array, groups: np.ndarray, n: int) -> pa.ListArray:
    """Lists 0 to n - 1 of the values whose ascending group number is theirs."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(groups, np.arange(n + 1)), pa.int32()), values)


def pieces(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before characters ``first`` and ``second``."""
    found: list[list[pa.Array]] = [[], [], []]
    owners = []
    for lists, own, done in _runs(texts):
        letters, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        place = np.arange(len(letters)) - lists.offsets.to_numpy()[parent] + done[parent]
        role = (place >= first[own][parent]).astype(np.int8) + (place >= second[own][parent])
        for r in range(3):
            mine = role == r
            found[r].append(pc.binary_join(_grouped(letters.filter(pa.array(mine)), parent[mine], len(own)), ""))
        owners.append(own)
    if not owners:
        return [pa.array([""] * len(texts), pa.string())] * 3
    # A text of several runs has a part of its pieces from each.
    return [pc.binary_join(_grouped(pa.concat_arrays(f), np.concatenate(owners), len(texts)), "") for f in found]


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in chunks(whole, "text")):
        text, form = batch["text"], batch["form"]
        cut = pc.not_equal(form, "plain")
        first = batch["prefix_chars"].filter(cut).to_numpy()
        second = first + batch["middle_chars"].filter(cut).to_numpy()
        prefix, middle, suffix = pieces(text.filter(cut), first, second)
        join = pc.binary_join_element_wise
        output = pc.if_else(
            pc.equal(form.filter(cut), "psm"),
            join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
            join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        )
        kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pc.replace_with_mask(text, cut, output)], [*kept, "output"])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``n`` counts the
    text's characters (code points). ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``: the text as it is, without counts. Plain are
    a tenth of the texts, empty and null ones, and those that hold a mark already.
    Rows that repeat an id are cut at places drawn alike. A null id has its own draw."""
    return text_batches(_plan(docs)).mapInArrow(_rearrange, FILLED)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(part, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
    )


def infilling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of all ``documents`` as written for infilling, and as restored from that."""
    filled = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    restored = restored_text(F.col("output"), F.col("form"))
    return filled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
