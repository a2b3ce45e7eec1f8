"""Find licence wording in texts, quoted whole or with small changes.

All known wordings go into one suffix automaton over words. A text is streamed
through it once, which gives, for every word, the longest run ending there that
occurs in some wording. Two things follow from that:

* every place where a phrase or a short notice stands in full;
* long runs that end there. Those of one wording are chained in its order, across
  inserted or changed words, to the span of the text that it covers.

Most words never reach the automaton: a run of two or more needs pairs of
neighbouring words that occur in a wording, and a table of these pairs rules out
nearly all ordinary prose, whole batches at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.llm.licence_texts import NOTICES, PHRASES, TEXTS
from attemptlake.llm.words import chunks, split_words, text_batches

#: Words of a run that may become part of a chain.
LONG = 5
#: Words that may lie between two chained runs, in the text and in the wording.
GAP = 20
#: Share of a whole text's words that a span must cover.
COVERED = 0.9

SPAN = "label string, first_word bigint, last_word bigint, coverage double"
FOUND = f"doc_id bigint, n_words bigint, phrases array<struct<label: string, word: bigint>>, score double, spans array<struct<{SPAN.replace(' ', ': ').replace(',:', ',')}>>"

# A-Z become lower case; other ASCII signs than letters and digits become spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Wording(NamedTuple):
    label: str
    words: list[str]
    phrase: bool
    whole: bool


def known_wordings() -> list[Wording]:
    """Phrases and short notices, which must stand in full, and whole texts."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    found = [Wording(label, split(text.lower()), True, True) for text, label in PHRASES.items()]
    found += [Wording(label, split(text.lower()), False, True) for label, texts in NOTICES.items() for text in texts]
    return found + [Wording(label, split(text.lower()), False, False) for label, text in TEXTS.items()]


class WordingAutomaton:
    """Suffix automaton of several sequences of word numbers.

    State 0 is the start. A state stands for runs of words that end at the same
    places; ``length`` is that of its longest run, ``link`` leads to the state of the
    longest shorter run that also ends elsewhere."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where runs of a state end: (sequence, place after the last word).
        self.ends: list[set[tuple[int, int]]] = [set()]
        #: Sequences that end in this state in full.
        self.complete: list[tuple[int, ...]] = [()]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence, 1):
                last = self._add(last, word)
                self.ends[last].add((number, place))
            self.complete[last] += (number,)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.complete[state] += self.complete[self.link[state]]

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        self.complete.append(())
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the run ``before`` and ``word``, parted from longer ones."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        part = self._state(dict(self.next[target]), self.link[target], self.length[before] + 1)
        self.link[target] = part
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For every word, the state and length of the longest known run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    def __init__(self, wordings: list[Wording]):
        self.wordings = wordings
        numbers: dict[str, int] = {}
        sequences = [[numbers.setdefault(w, len(numbers)) for w in wording.words] for wording in wordings]
        self.automaton = WordingAutomaton(sequences)
        self.vocabulary = pa.array(list(numbers), pa.string())
        self.pairs = np.zeros((len(numbers), len(numbers)), bool)
        for s in sequences:
            self.pairs[s[:-1], s[1:]] = True

    def stretches(self, words: pa.DictionaryArray, start: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Text number, first word and word numbers of all stretches of known pairs."""
        known = pc.fill_null(pc.index_in(words.dictionary, self.vocabulary), -1).to_numpy()
        number = known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int32)
        pair = (number[:-1] >= 0) & (number[1:] >= 0)
        pair[pair] = self.pairs[number[:-1][pair], number[1:][pair]]
        ends = start[1:-1]
        pair[ends[(ends > 0) & (ends < len(number))] - 1] = False
        edge = np.flatnonzero(np.diff(np.concatenate([[0], pair.astype(np.int8), [0]])))
        text = np.searchsorted(start, edge[::2], "right") - 1
        for own, a, b in zip(text.tolist(), edge[::2].tolist(), edge[1::2].tolist()):
            yield own, a - int(start[own]), number[a : b + 1].tolist()

    def read(self, first: int, words: list[int], places: list, runs: list) -> None:
        """Note wordings that stand in full, and long runs, of one stretch.

        ``places`` gets (wording, first word); ``runs`` gets (end in the text, length,
        wording, end there)."""
        automaton = self.automaton
        state = length = 0
        for at, (now, n) in enumerate(automaton.statistics(words), first):
            if length >= LONG and n <= length:
                self._note(at, state, length, runs)
            state, length = now, n
            for wording in automaton.complete[state]:
                size = len(self.wordings[wording].words)
                if size <= length:
                    places.append((wording, at + 1 - size))
        if length >= LONG:
            self._note(first + len(words), state, length, runs)

    def _note(self, end: int, state: int, length: int, runs: list) -> None:
        """A run that goes no further, and for other wordings its longest ending there."""
        seen: set[tuple[int, int]] = set()
        while length >= LONG:
            for wording, place in self.automaton.ends[state] - seen:
                if not self.wordings[wording].whole:
                    runs.append((end, length, wording, place))
            seen |= self.automaton.ends[state]
            state = self.automaton.link[state]
            length = self.automaton.length[state]

    def spans(self, places: list, runs: list) -> tuple[float, list[tuple[str, int, int, float]]]:
        """The best coverage, and the spans that are covered well enough.

        Of spans that overlap, the one that covers most words stays."""
        found = [(len(w.words), 1.0, w.label, first, first + len(w.words) - 1)
                 for w, first in ((self.wordings[i], first) for i, first in places) if not w.phrase]
        best = 1.0 if places else 0.0
        by_wording: dict[int, list] = {}
        for end, length, wording, place in sorted(set(runs)):
            by_wording.setdefault(wording, []).append((end, length, place))
        for wording, own in by_wording.items():
            size, label = len(self.wordings[wording].words), self.wordings[wording].label
            for covered, first, end in chains(own, size):
                best = max(best, covered / size)
                if covered >= COVERED * size:
                    found.append((covered, covered / size, label, first, end - 1))
        kept: list[tuple[str, int, int, float]] = []
        taken = np.zeros(max((f[4] for f in found), default=-1) + 1, bool)
        for _, coverage, label, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                kept.append((label, first, last, coverage))
        return best, sorted(kept, key=lambda k: k[1])


def chains(runs: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
    """Runs of one wording of ``size`` words, joined in its order: (words covered, first word, end).

    ``runs`` has (end in the text, length, end in the wording), ascending. A run
    continues the chain that covers most, if neither side skips more than ``GAP``
    words. Every beginning gives its best chain."""
    best: dict[int, tuple[int, int]] = {}
    open_: list[tuple[int, int, int, int]] = []
    for end, length, place in runs:
        covered, first = length, end - length
        open_ = [o for o in open_ if end - o[0] <= GAP + size]
        for before, before_place, before_covered, before_first in open_:
            new = min(length, end - before, place - before_place)
            near = end - length - before <= GAP and place - length - before_place <= GAP
            if new > 0 and near and before_covered + new > covered:
                covered, first = before_covered + new, before_first
        open_.append((end, place, covered, first))
        best[first] = max(best.get(first, (0, 0)), (covered, end))
    return [(covered, first, end) for first, (covered, end) in best.items()]


def _fold(texts: pa.StringArray) -> pa.StringArray:
    """Lower-case texts in which only letters, digits and non-ASCII signs are left."""
    filled = pc.fill_null(texts, "")
    _, ends, data = filled.buffers()
    ends = np.frombuffer(ends, np.int32)[filled.offset : filled.offset + len(filled) + 1] if len(filled) else np.zeros(1, np.int32)
    own = data[int(ends[0]) : int(ends[-1])].to_pybytes() if data is not None else b""
    return pa.StringArray.from_buffers(len(filled), pa.py_buffer(ends - ends[0]), pa.py_buffer(own.translate(_FOLD)))


def _scan(batches: Iterator[pa.RecordBatch], wordings: list[Wording]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(wordings)
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])), pa.float64(),
             pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())]))]
    for batch in (part for whole in batches for part in chunks(whole, "text")):
        words, start = split_words(_fold(batch["text"]), lower=False)
        hits: dict[int, tuple[list, list]] = {}
        for own, first, numbers in scanner.stretches(words, start):
            scanner.read(first, numbers, *hits.setdefault(own, ([], [])))
        phrases, scores, spans = [[] for _ in range(len(batch))], np.zeros(len(batch)), [[] for _ in range(len(batch))]
        for own, (places, runs) in hits.items():
            phrases[own] = [(wordings[w].label, first) for w, first in places if wordings[w].phrase]
            scores[own], spans[own] = scanner.spans(places, runs)
        columns = [batch["doc_id"], np.diff(start), phrases, scores, spans]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds)],
            ["doc_id", "n_words", "phrases", "score", "spans"],
        )


def scan_licences(docs: DataFrame, wordings: list[Wording] | None = None) -> DataFrame:
    """Licence wording in every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    letters, digits and non-ASCII signs, A-Z in lower case, numbered from 0. Each row
    gives ``n_words``; ``phrases``, all places of the known phrases; ``spans``, the
    stretches that a notice or licence text covers, with their share of its words; and
    ``score``, the highest such share, also of texts quoted in part. A null text counts
    as empty and has none of these. Rows that repeat an id are scanned each."""
    wordings = known_wordings() if wordings is None else wordings
    return text_batches(docs).select("doc_id", "text").mapInArrow(partial(_scan, wordings=wordings), FOUND)


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of all ``documents``: those of plain phrases, and those of all wording."""
    found = scan_licences(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def labels(*lists: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in lists]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "spans").alias("labels"), "score",
    )
