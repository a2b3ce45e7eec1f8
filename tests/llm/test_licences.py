"""Licence wording against plain searches. The prose around it is made up."""

import random
import re

import pytest

from attemptlake.llm import licences
from attemptlake.llm.licence_texts import PHRASES, TEXTS

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(spark, texts):
    table = spark.createDataFrame([(i, t, "l", 1.0) for i, t in enumerate(texts)], "doc_id bigint, text string, labels string, score double")
    return {r.doc_id: r for r in licences.scan_licences(table.repartition(2)).collect()}


def test_phrases_equal_plain_search(spark):
    draw = random.Random(4)
    pieces = ["CC-BY", "cc by", "General Public\nLicense", "general public", "All rights reserved.", "all rights", "É", "İ", "word", "cc", "by", "_", "\0"]
    texts = [" ".join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(300)] + [None, "", "  ", "cc by " * 50_000]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(label, k) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        assert found[i].n_words == len(words)
        assert sorted(map(tuple, found[i].phrases)) == sorted(places)


def test_statistics_are_longest_known_runs():
    draw = random.Random(6)
    known = [[draw.randrange(3) for _ in range(draw.randrange(1, 15))] for _ in range(8)]
    runs = {tuple(k[a:b]) for k in known for a in range(len(k)) for b in range(a + 1, len(k) + 1)}
    automaton = licences.WordingAutomaton(known)
    text = [draw.randrange(4) for _ in range(500)]
    for end, (state, length) in enumerate(automaton.statistics(text), 1):
        assert length == max((n for n in range(1, 16) if tuple(text[max(0, end - n) : end]) in runs and n <= end), default=0)
        run = text[end - length : end]
        if length:
            assert automaton.ends[state] == {(i, b) for i, k in enumerate(known) for b in range(length, len(k) + 1) if k[b - length : b] == run}
            complete = {i for i in automaton.complete[state] if len(known[i]) <= length}
            assert complete == {i for i, k in enumerate(known) if len(k) <= length and run[length - len(k) :] == k}


@pytest.mark.parametrize("label", sorted(TEXTS))
def test_texts_are_found_whole_and_changed(spark, label):
    words = TEXTS[label].split()
    changed = words[:20] + ["Example", "Company"] + words[21:]
    found = scan(spark, [TEXTS[label], "Some prose first. " + " ".join(changed).upper() + " More prose.", " ".join(words[: len(words) // 2])])
    assert [(s.label, s.first_word, s.coverage) for s in found[0].spans] == [(label, 0, 1.0)]
    assert label in {s.label for s in found[1].spans} and found[1].spans[0].first_word == 3
    assert label not in {s.label for s in found[2].spans if s.coverage < 1}
    assert 0.3 < found[2].score <= 1


def test_repeated_texts_and_plain_prose(spark):
    found = scan(spark, [TEXTS["isc"] * 30, "The software of the house is provided to any person in the city for the use of the public."])
    assert [s.label for s in found[0].spans] == ["isc"] * 30
    assert (found[1].score, found[1].spans, found[1].phrases) == (0, [], [])


def test_query_joins_labels(spark, scratch):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, None), (3, "Released under the MIT License."), (3, "cc by")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r) for r in licences.licensed_documents(spark, scratch).collect()}
    assert found == {
        (1, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 5, 0, None, None, "", "mit", 1.0),
        (3, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
    }
