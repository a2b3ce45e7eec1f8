"""Bounded labelled samples and score calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attemptlake.llm.words import text_batches

#: Longer labelled texts are left out of a fit (they are still scored whole).
MAX_EXAMPLE_BYTES = 1 << 17


def fold(id_col: Column, folds: int) -> Column:
    """A stable fold number from the id's text: crc32 mod ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """At most ``per_class`` labelled texts of each class 0 and 1, with weights.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    column ``label``. Rows are picked by a hash of the id, so reruns agree. The
    result (columns ``text``, ``y``, ``weight``) is small enough for the driver:
    the weights restore the share that each class has among all labels. Null
    labels, null texts and texts over ``MAX_EXAMPLE_BYTES`` take no part; a
    document labelled twice counts once, with its larger label."""
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("example_id"))
        .agg(F.max(label).alias("y"))
    )
    shares = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    picked = [
        known.where(F.col("y") == y).orderBy(F.xxhash64("example_id"), "example_id").limit(per_class)
        for y in (0, 1)
    ]
    # At most 2 * per_class ids of 8 bytes: safe to broadcast at any corpus size.
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    rows = (
        text_batches(docs)
        .select("doc_id", "text")
        .join(ids, F.col("doc_id") == F.col("example_id"))
        .where(F.octet_length("text") <= MAX_EXAMPLE_BYTES)
        .select("doc_id", "text", "y")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    y = rows["y"].to_numpy()
    weight = np.zeros(len(y))
    for value in (0, 1):
        here = y == value
        if here.any():
            weight[here] = shares[value] / here.sum()
    return pa.table({"doc_id": rows["doc_id"], "text": rows["text"], "y": y, "weight": weight})


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted one-variable logistic fit.

    A light penalty on the slope keeps separable samples finite. With one class
    or no rows the slope is 0 and the offset states the class share."""
    if len(y) == 0:
        return 0.0, 0.0
    weight = weight * len(y) / weight.sum()
    share = (weight @ y + 0.5) / (len(y) + 1)
    slope, offset = 0.0, float(np.log(share / (1 - share)))
    if y.min() == y.max():
        return slope, offset
    scale = x.std() or 1.0
    z = np.column_stack([x / scale, np.ones(len(x))])
    light = np.array([0.01, 1e-6])

    def loss(at: np.ndarray) -> float:
        t = z @ at
        return float(weight @ (np.logaddexp(0, t) - y * t) + light @ at**2 / 2)

    at = np.array([slope, offset])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ at, -30, 30)))
        gradient = z.T @ (weight * (p - y)) + light * at
        step = np.linalg.solve((z.T * (weight * p * (1 - p))) @ z + np.diag(light), gradient)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step /= 2
        at = at - step
        if np.abs(step).max() < 1e-7:
            break
    return float(at[0] / scale), float(at[1])


def logistic(x: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
