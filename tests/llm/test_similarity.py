"""Near copies that each have changes of their own, around the required share."""

import random

import pytest

from attemptlake.llm import jaccard


def _set(text, width):
    words = text.lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def _groups(texts, width, percent):
    sets = [_set(t, width) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_copies_with_changes_of_their_own_equal_brute_force(spark, width, percent):
    # Made-up word lists: three texts, each copied with 0 to 6 changed words and cut ends.
    random.seed(5)
    texts = []
    for base in range(3):
        words = [f"w{random.randrange(400)}" for _ in range(60 + 40 * base)]
        for copy in range(60):
            changed = list(words)
            for _ in range(copy % 7):
                changed[random.randrange(len(words))] = f"x{random.randrange(10_000)}"
            texts.append(" ".join(changed[: len(words) - random.randrange(6)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs, width, percent).collect()}
    expected = _groups(texts, width, percent)
    assert 3 < len(set(expected)) < len(texts)
    assert [found[i] for i in range(len(texts))] == expected


def test_pairs_of_different_length_keep_their_link(spark):
    # Made-up word lists: each text comes again with another word near its end and ten more.
    random.seed(7)
    texts = []
    for pair in range(1000):
        words = [f"p{pair}w{i}" for i in range(103)]
        texts += [" ".join(words), " ".join([*words[:-3], "other", *words[-2:], *(f"p{pair}x{i}" for i in range(10))])]
    assert len(_set(texts[0], 4) & _set(texts[1], 4)) / len(_set(texts[0], 4) | _set(texts[1], 4)) > 0.85
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs, 4, 85).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_sets_that_share_a_passage_meet_once(spark):
    # Made-up n-grams: two groups of sets whose entries are the same 30 columns.
    rows = [(gram, i, 100, gram) for gram in range(30) for i in (1, 2, 3)]
    entries = spark.createDataFrame(rows, "gram bigint, id bigint, n bigint, at int")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node bigint, component bigint")
    mixed = jaccard._mixed_columns(entries, groups)
    assert sorted(map(tuple, jaccard._meetings(mixed, 85).collect())) == [(3, 1), (3, 2)]
