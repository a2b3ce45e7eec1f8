"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the exact cosine of their TF-IDF
vectors, found through a block-max inverted index. The nearest examples vote,
each with the square of its cosine, and a logistic fit on labelled texts that
the index does not hold turns the vote into a probability. The examples that
voted are returned as evidence.

The vectors use the terms whose presence tells the two labels apart beyond
chance; the many words that say nothing about toxicity would otherwise decide
which examples are near.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.llm.blockmax import BlockMaxIndex
from attemptlake.llm.labelled import fit_logistic, fold, labelled_sample, logistic

WORD = re.compile(r"\w+")
#: Longer words also count by their first letters, so that inflected and
#: compound forms of a rare word share a term.
STEM = 5
NEIGHBOURS = 15
#: Standard errors by which a term's share must differ between the labels.
TELLING = 6.0
#: Votes that a text without near examples is taken to have, all "not toxic".
EMPTY_VOTE = 0.1
#: Documents at or above this score count as toxic.
REJECT_FROM = 0.5

RESULT = "struct<score: double, evidence: array<struct<doc_id: bigint, cosine: double, toxic: int>>>"


def _terms(text: str | None) -> Counter:
    """The whole text's lower-case words, and the stems of the longer ones."""
    words = Counter(WORD.findall((text or "").lower()))
    stems: Counter = Counter()
    for word, n in words.items():
        if len(word) > STEM:
            stems[word[:STEM] + "-"] += n
    return words + stems


def _telling_terms(texts: list[str], y: np.ndarray) -> list[str]:
    """Terms whose document share differs between the classes beyond chance."""
    per_class = [Counter(t for text, v in zip(texts, y) if v == k for t in _terms(text)) for k in (0, 1)]
    n = [max(1, int((y == k).sum())) for k in (0, 1)]
    terms = sorted(set(per_class[0]) | set(per_class[1]))
    a, b = (np.array([c[t] for t in terms], dtype=float) for c in per_class)
    pooled = (a + b) / sum(n)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n[0] + 1 / n[1])) + 1e-12
    apart = np.abs(a / n[0] - b / n[1]) / error
    return [t for t, z in zip(terms, apart) if z >= TELLING]


@dataclass
class ToxicityModel:
    """Labelled examples behind an index, with the calibration of their votes."""

    terms: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    slope: float = 0.0
    offset: float = 0.0
    seen: dict = field(default_factory=dict, repr=False)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length TF-IDF weights of the whole text."""
        known = self.terms
        return _unit(Counter({known[t]: n for t, n in _terms(text).items() if t in known}), self.idf)

    def neighbours(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """The vote (0 to 1), and the voting examples with their cosines."""
        terms, weights = self.vector(text)
        key = terms.tobytes() + weights.tobytes()
        if key not in self.seen:
            if len(self.seen) >= 10_000:
                self.seen.clear()
            near, cosine = self.index.search(terms, weights, NEIGHBOURS)
            power = self.weight[near] * cosine**2
            self.seen[key] = float(power @ self.toxic[near] / (power.sum() + EMPTY_VOTE)), near, cosine
        return self.seen[key]

    def score(self, text: Column) -> Column:
        """A struct of the probability that ``text`` is toxic, and the evidence."""
        blank = ToxicityModel(**{k: v for k, v in self.__dict__.items() if k != "seen"})

        @F.arrow_udf(RESULT)
        def toxicity(texts: pa.Array) -> pa.Array:
            found = [blank.neighbours(t.as_py()) for t in texts]
            near = np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)]).astype(np.int64)
            cosine = np.concatenate([f[2] for f in found] or [np.zeros(0)])
            example = pa.StructArray.from_arrays(
                [pa.array(blank.example_ids[near]), pa.array(cosine), pa.array(blank.toxic[near].astype(np.int32))],
                ["doc_id", "cosine", "toxic"],
            )
            ends = np.cumsum([0, *(len(f[1]) for f in found)], dtype=np.int32)
            score = logistic(np.array([f[0] for f in found], dtype=float), blank.slope, blank.offset)
            return pa.StructArray.from_arrays(
                [pa.array(score), pa.ListArray.from_arrays(pa.array(ends), example)], ["score", "evidence"]
            )

        return toxicity(text)


def _unit(found: Counter, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms = np.array(sorted(found), dtype=np.int64)
    weights = (1 + np.log(np.array([found[t] for t in terms], dtype=float))) * idf[terms]
    return terms, weights / (np.sqrt((weights**2).sum()) or 1.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> ToxicityModel:
    """Index at most ``per_class`` labelled texts of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 toxic, 0 not). Three quarters of the sample are the examples,
    the rest calibrates. Without labels every score is 0.5."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    texts, y, weight = sample["text"].to_pylist(), sample["y"].to_numpy(), sample["weight"].to_numpy()
    apart = np.arange(len(y)) % 4 == 3
    examples = [t for t, a in zip(texts, apart) if not a]
    toxic, votes = y[~apart], weight[~apart]
    terms = {t: i for i, t in enumerate(_telling_terms(examples, toxic))}
    held = [Counter({terms[t]: n for t, n in _terms(text).items() if t in terms}) for text in examples]
    share = np.zeros(len(terms))
    for c, w in zip(held, votes):
        share[list(c)] += w
    idf = np.log((1 + votes.sum()) / (1 + share)) + 1
    vectors = [_unit(c, idf) for c in held]
    none = np.zeros(0, np.int64)
    index = BlockMaxIndex(
        np.concatenate([none, *(v[0] for v in vectors)]),
        np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors]),
        np.concatenate([np.zeros(0), *(v[1] for v in vectors)]),
        len(terms),
        len(vectors),
    )
    model = ToxicityModel(terms, idf, index, sample["doc_id"].to_numpy()[~apart], toxic, votes / max(1e-12, votes.min(initial=1e9)))
    x = np.array([model.neighbours(t)[0] for t, a in zip(texts, apart) if a])
    model.slope, model.offset = fit_logistic(x, y[apart], weight[apart])
    return model


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(fold(F.col("doc_id"), 5) != 0)


def harmless_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns, without those that count as toxic."""
    return docs.where(fit_toxicity(docs, training_labels(labels)).score(F.col("text"))["score"] < REJECT_FROM)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted``, ``evidence`` for every document.

    Labels are learned only from documents outside the held-out fold. Each input
    row gives one output row, repeated ids included. A null or empty text, or
    one without any telling term, has no near example: it gets the low score of
    such texts and no evidence."""
    own_fold = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, training_labels(labels))
    scored = docs.select("doc_id", own_fold.alias("held_out"), model.score(F.col("text")).alias("found"))
    score = F.col("found.score")
    return scored.select(
        "doc_id", "held_out", score.alias("score"), (score >= REJECT_FROM).cast("int").alias("predicted"), "found.evidence"
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    return score_toxicity(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")
    )
