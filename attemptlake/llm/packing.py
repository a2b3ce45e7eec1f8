"""Pack tokenized documents into training sequences with little padding.

A document's ids are cut into full sequences; what remains is shorter than one.
Remainders share sequences by minimum bin slack: the longest one left opens a
sequence, and a subset-sum over the other lengths picks those that fill the room
closest to capacity. The reachable sums are the bits of one integer, so adding a
length is a shift. Going back through the sums tells how often each length is
used.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attemptlake.config import write_scratch
from attemptlake.llm.blockmax import spans
from attemptlake.llm.words import chunks, split_words, text_batches

CAPACITY = 2048
END_ID = 1
#: Remainders that one task packs together.
GROUP = 32_768
#: Bytes of text tokenized at once: the more, the fewer words come up again.
CHUNK = 8 << 20
#: Bytes of text split into words at once. Until equal words are merged, they take several times that room.
SPLIT = 1 << 20
#: Words that are Python strings at once. Such strings take many times the room of their text.
WORDS = 8_192
#: Parts of words whose ids a task remembers.
REMEMBERED = 150_000

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACED = PIECE + ", sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids of single words, equal to those of the whole tokenizer.

    For tokenizers that drop white space, the ids of a text are those of its
    words. Words of plain letters and signs go to the tokenizer's model directly,
    which is several times faster than its full pipeline; a few probe words tell
    whether both ways agree for the tokenizer at hand. Words that hold one of the
    definition's added tokens, such as an end-of-text mark, take the full pipeline:
    the model alone does not know these tokens."""

    PLAIN = "[!-~À-ÖØ-öø-į]+"
    PROBES = ("don't", "l'été,", "x1_y22!!", "größe", "señor.", "a-b/c", "[ok]", "we'll", "--", "abc", "<a>", "It")

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        steps = json.loads(definition)
        self.parts = regex.compile(_split_pattern(steps) or r"\S+")
        added = [re.escape(t["content"].lower()) for t in steps.get("added_tokens") or []]
        self.added = "|".join(added) or "^$"
        # Byte-level models write every byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(other)}
        # Ids are held as the bytes of 32-bit numbers, several times smaller than Python's own.
        self.known: dict[str, bytes] = {}
        self.direct = all([self._plain(w.lower())] == self._full([w]) for w in self.PROBES)

    def _full(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.whole.encode_batch_fast(words, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            text = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
            if len(self.known) < REMEMBERED:
                self.known[part] = ids
        return ids

    def _plain(self, word: str) -> bytes:
        """The ids of a lower-case word. One of letters only is a single part."""
        if word.isalpha():
            return self._part(word)
        return b"".join(map(self._part, self.parts.findall(word)))

    def ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has."""
        lower = pc.utf8_lower(words)
        plain = pc.and_(pc.match_substring_regex(words, f"^{self.PLAIN}$"), pc.invert(pc.match_substring_regex(lower, self.added)))
        plain = plain.to_numpy(zero_copy_only=False) & self.direct
        # Words that differ in capitals only have the same ids, unless they hold an added token.
        each = pc.if_else(pa.array(plain), lower, words).dictionary_encode()
        distinct, codes = each.dictionary, each.indices.to_numpy()
        direct = np.zeros(len(distinct), bool)
        direct[codes[plain]] = True
        count, parts = np.zeros(len(distinct), np.int64), []
        for at in range(0, len(distinct), WORDS):
            some = list(zip(distinct.slice(at, WORDS).to_pylist(), direct[at : at + WORDS].tolist()))
            whole = iter(self._full([w for w, d in some if not d]))
            found = [self._plain(w) if d else next(whole) for w, d in some]
            count[at : at + WORDS] = np.fromiter(map(len, found), np.int64, len(found)) // 4
            parts.append(b"".join(found))
        flat = np.frombuffer(b"".join(parts), np.uint32)
        return flat[spans((np.cumsum(count) - count)[codes], count[codes])], count[codes]


def _split_pattern(definition: dict) -> str | None:
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and "Regex" in s["pattern"]), None)


def _words(part: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts and where each text's words start, as from ``split_words``."""
    found, starts, total = [], [np.zeros(1, np.int64)], 0
    for some in chunks(part, "text", SPLIT):
        # Added tokens may count only as they are written, so words keep their case.
        words, start = split_words(some["text"], lower=False)
        found.append(words)
        starts.append(start[1:] + total)
        total += len(words)
    return pa.chunked_array(found).unify_dictionaries().combine_chunks(), np.concatenate(starts)


def _pieces(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Full sequences and remainders of each document, with checksums of their ids."""
    tokenizer = WordTokenizer(definition)
    for batch in batches:
        for part in chunks(batch, "text", CHUNK):
            words, start = _words(part)
            ids, count = tokenizer.ids(words.dictionary)
            first, codes = np.cumsum(count) - count, words.indices.to_numpy()
            del words
            rows = []
            # Ids are written out for one document at a time: those of all take much more room than the text.
            for row, (a, b) in enumerate(zip(start[:-1].tolist(), start[1:].tolist())):
                each = codes[a:b]
                own = np.append(ids[spans(first[each], count[each])], np.uint32(END_ID)).astype("<u4")
                for at in range(0, len(own), CAPACITY):
                    piece = own[at : at + CAPACITY]
                    rows.append((row, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )


def fill(lengths: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How often to use each length, so that the sum comes closest to ``room``.

    ``lengths`` has pairs of a length and how many there are."""
    sums, steps, mask, goal = 1, [], (1 << (room + 1)) - 1, 1 << room
    for length, left in lengths:
        left = min(left, room // length)
        times = 1
        while left and not sums & goal:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & mask
            left, times = left - times, times * 2
        if sums & goal:
            break
    total, used = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def _place(table: pa.Table) -> pa.Table:
    """Sequence and offset of every piece of one group."""
    table = table.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
    length = table["length"].to_numpy()
    values, first, many = np.unique(length, return_index=True, return_counts=True)
    waiting = {int(v): list(range(f, f + n)) for v, f, n in zip(values, first, many)}
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    number = table["group_no"][0].as_py() << 32
    order = sorted(waiting, reverse=True)
    while order:
        longest = order[0]
        room = CAPACITY - longest
        chosen = [waiting[longest].pop()]
        if room:
            for each, times in fill([(v, len(waiting[v])) for v in _fitting(order, waiting, room)], room).items():
                chosen += [waiting[each].pop() for _ in range(times)]
        order = [v for v in order if waiting[v]] if any(not waiting[length[i]] for i in chosen) else order
        at = 0
        for i in chosen:
            sequence[i], offset[i], at = number, at, at + length[i]
        number += 1
    return table.drop_columns("group_no").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def _fitting(order: list[int], waiting: dict[int, list[int]], room: int) -> Iterator[int]:
    return (v for v in order if v <= room and waiting[v])


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every token of every document goes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer definition that drops white space;
    the driver reads it. A document's ids are its text's ids and ``END_ID``, so a
    null or empty text has that one id. Each piece comes back as ``doc_id``,
    ``start`` and ``length`` (its ids within the document), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place). Rows that repeat
    an id are packed as documents of their own."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    pieces = write_scratch(text_batches(docs).select("doc_id", "text").mapInArrow(partial(_pieces, definition=definition), PIECE), "pieces")
    groups = -(-pieces.count() // GROUP) or 1
    dealt = pieces.withColumn("group_no", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group_no").applyInArrow(_place, PLACED)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
