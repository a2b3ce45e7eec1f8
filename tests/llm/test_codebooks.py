"""Vector codes against a plain version that compares every part with every entry."""

import hashlib

import numpy as np
import pytest

from attemptlake.llm import codebooks

VECTORS = "vec_id bigint, embedding array<float>, label int, codes string, error string"


def plain_codes(units, parts, entries, rounds):
    width = units.shape[1] // parts
    own = [units[:, p * width : (p + 1) * width] for p in range(parts)]
    books = [o[:entries].copy() for o in own]
    for step in range(rounds + 1):
        far = [((o[:, None] - b[None]) ** 2).sum(axis=2) for o, b in zip(own, books)]
        codes = [f.argmin(axis=1) for f in far]
        for o, b, c in zip(own, books, codes) if step < rounds else ():
            for e in set(c.tolist()):
                b[e] = [sum(column) // len(column) for column in o[c == e].T.tolist()]
    return np.array(codes).T, sum(f.min(axis=1) for f in far), books


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    found = [(i, [float(x) for x in draw.normal(i % 7 - 3, 0.3, 16).astype(np.float32)], i % 3 or None) for i in range(300)]
    # Repeated vectors and equal parts make ties.
    return found + [(1000 + i, found[i % 4][1], 9) for i in range(40)] + [(5, [0.0] * 16, 1)]


def test_codes_equal_plain_version(spark, vectors):
    odd = [(2000, None, 1), (2001, [1.0, None] * 8, 1), (2002, [float("nan")] * 16, 1), (2003, [float("inf")] * 16, 1), (2004, [1.0], 1), (2005, [], 1)]
    table = spark.createDataFrame([(*v, "c", "e") for v in vectors + odd], VECTORS).repartition(5)
    found = codebooks.compress_vectors(table, parts=8, entries=16, rounds=6)
    kept = sorted(vectors, key=lambda v: (v[0], v[1]))
    units = np.floor(np.array([v[1] for v in kept], np.float64) * 4096).astype(np.int64)
    codes, error, books = plain_codes(units, 8, 16, 6)
    assert sorted((r.vec_id, r.label or 0, r.codes, r.error) for r in found.rows.collect()) == sorted(
        (v[0], v[2] or 0, c, e) for v, c, e in zip(kept, codes.tolist(), error.tolist()))
    assert all((a == b).all() for a, b in zip(found.books, books))
    text = ",".join(str(x) for b in books for x in b.ravel())
    assert codebooks.books_digest(found.books) == hashlib.sha256(text.encode()).hexdigest()


def test_assignment_after_moves_equals_full_scan():
    draw = np.random.default_rng(8)
    own, book = draw.integers(-9, 9, (500, 3)), draw.integers(-9, 9, (12, 3))
    code, distance = codebooks.nearest_entries(own, book, np.ones(12, bool), np.zeros(500, int), np.zeros(500, int))
    for _ in range(20):
        moved = draw.random(12) < 0.3
        book = np.where(moved[:, None], draw.integers(-9, 9, (12, 3)), book)
        code, distance = codebooks.nearest_entries(own, book, moved, code, distance)
        far = ((own[:, None] - book[None]) ** 2).sum(axis=2)
        assert (code == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(3, [1.0] * 8, 1, "", ""), (None, [2.0] * 8, None, "", "")], VECTORS)
    found = codebooks.compress_vectors(few)
    assert sorted((r.codes, r.error) for r in found.rows.collect()) == [([0] * 8, 0), ([1] * 8, 0)]
    assert codebooks.compress_vectors(few.limit(0)).rows.collect() == []


def test_query_sums_errors_by_label(spark, vectors, scratch):
    vectors = [v for v in vectors if v[0] != 5]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = codebooks.coded_embeddings(spark, scratch).collect()
    labels = {v[0]: v[2] for v in vectors}
    assert len(found) == len(vectors) and len({r.codebooks_sha256 for r in found}) == 1
    for label in (None, 2, 9):
        own = [r for r in found if labels[r.vec_id] == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}
        assert all(len(r.code) == 16 and set(r.code[::2]) == {"0"} for r in own)
