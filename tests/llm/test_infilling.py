"""Texts rearranged for infilling: the stated cuts, and back to the exact text. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from attemptlake.llm import infilling


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_are_cut_as_stated_and_come_back(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab<>PSM é漢🙂\n\0") for _ in range(draw.choice([1, 2, 9, 300]))) for _ in range(400)]
    texts += [None, "", "<P>", "a <S> b", "<<P", "x" * 3_000_000, texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, "other")]
    table = spark.createDataFrame([(*r, "n", "f") for r in rows], "doc_id bigint, text string, n string, form string").repartition(3)
    filled = infilling.fill_in_middle(table)
    found = filled.withColumn("back", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(expected(*r) for r in rows)
    assert Counter((r.doc_id, r.back) for r in found) == Counter((i, t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_long_texts_are_cut_in_several_runs(monkeypatch):
    monkeypatch.setattr(infilling, "RUN", 1000)
    draw = random.Random(1)
    texts = ["".join(draw.choice("aé漢🙂 \n") for _ in range(draw.choice([0, 1, 700, 5000]))) for _ in range(100)]
    first = np.array([draw.randint(0, len(t)) for t in texts])
    second = np.array([draw.randint(a, len(t)) for t, a in zip(texts, first)])
    found = infilling.pieces(pa.array(["before", *texts])[1:], first, second)
    assert [tuple(p.as_py() for p in cut) for cut in zip(*found)] == [(t[:a], t[a:b], t[b:]) for t, a, b in zip(texts, first, second)]


def test_empty_table_and_null_id(spark):
    table = spark.createDataFrame([(None, "some words")], "doc_id bigint, text string")
    assert infilling.fill_in_middle(table).count() == 1
    assert infilling.fill_in_middle(table.limit(0)).collect() == []
