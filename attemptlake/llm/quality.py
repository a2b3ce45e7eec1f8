"""Quality scores from compression with two dictionaries.

One zstandard dictionary is built from good texts, one from bad texts. A text
that resembles the good ones compresses better with the good dictionary. The
difference of the two compressed sizes over their sum is the signal; a logistic
fit on labelled texts that neither dictionary has seen turns it into a
probability.

Texts are compressed in blocks of equal size, each from a fresh dictionary
state: within one long stream a text would soon match its own past rather than
the dictionary, and long texts would all look alike.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attemptlake.llm.labelled import fit_logistic, fold, labelled_sample, logistic

BLOCK_BYTES = 1024
LEVEL = 1
DICT_BYTES = 112_640
#: Blocks that a dictionary is trained on, at most.
DICT_BLOCKS = 8_000
#: Documents at or above this score count as good.
KEEP_FROM = 0.7


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def _train(texts: list[bytes]) -> bytes:
    """A dictionary from blocks spread evenly over the texts.

    The trainer needs a minimum of material; small samples serve as a plain
    content dictionary instead."""
    blocks = [b for t in texts for b in _blocks(t)]
    keep = np.linspace(0, len(blocks) - 1, min(len(blocks), DICT_BLOCKS)).astype(int) if blocks else []
    chosen = [blocks[i] for i in keep]
    try:
        return zstandard.train_dictionary(DICT_BYTES, chosen, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return (b"\n".join(chosen) or b"\n" * 8)[-DICT_BYTES:].rjust(8)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def signals(self, texts: Iterable[str | None]) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each text; 0 for no text."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        found = []
        for text in texts:
            blocks = _blocks((text or "").encode())
            g = sum(len(good.compress(b)) for b in blocks)
            b = sum(len(bad.compress(b)) for b in blocks)
            found.append((b - g) / max(1, b + g))
        return np.array(found, dtype=float)

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is good, over the whole text."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(logistic(self.signals(t.as_py() for t in texts), self.slope, self.offset))

        return quality_score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4_000) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Three quarters of the sample build the
    dictionaries, the rest calibrates. Without labels every score is 0.5."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    texts = [(t or "").encode() for t in sample["text"].to_pylist()]
    y, weight = sample["y"].to_numpy(), sample["weight"].to_numpy()
    apart = np.arange(len(y)) % 4 == 3
    model = QualityModel(*(_train([t for t, v, a in zip(texts, y, apart) if v == c and not a]) for c in (1, 0)))
    x = model.signals(t.decode() for t, a in zip(texts, apart) if a)
    return QualityModel(model.good, model.bad, *fit_logistic(x, y[apart], weight[apart]))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(fold(F.col("doc_id"), 4) != 2)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns, without those whose score is below ``KEEP_FROM``."""
    return docs.where(fit_quality(docs, training_labels(labels)).score(F.col("text")) >= KEEP_FROM)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` for every document.

    Labels are learned only from documents outside the held-out fold. Each input
    row gives one output row, repeated ids included. A null or empty text carries
    no signal and gets the score of an even text."""
    model = fit_quality(docs, training_labels(labels))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")
    )
