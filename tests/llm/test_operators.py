"""Corpus operators on small built tables, against brute force or round trips.

All texts, labels, pages and chat turns here are made up for the tests.
"""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attemptlake.config import new_work_dir
from attemptlake.llm import chat, jaccard, membership, mixing, neighbours, packing, quality, search, sharding, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, score double, n string, digest string"


def prose(seed, words=60, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Originals, near and exact copies, a long text, and odd rows."""
    found = [(i, prose(i), f"s{i % 4}") for i in range(120)]
    found += [(200 + i, prose(i % 5).replace("w1", "x", i % 3), "s1") for i in range(40)]
    found += [(300, None, None), (301, "", "s0"), (302, " \t\n", "s9"), (303, "one", None), (304, "one", "s2"),
              (305, prose(7, 30_000), "s3"), (306, "É à la ñ <b> 12", "s3"), (None, prose(1), "s1")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that share names with the operators' own.
    return spark.createDataFrame([(*r, 0.5, "n", "d") for r in rows], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, rows):
    ids = [r[0] for r in rows if r[0] is not None]
    return spark.createDataFrame([(i, i % 2, i % 2) for i in ids] + [(None, 1, 1), (0, None, None)],
                                 "doc_id bigint, quality int, toxic int")


def ids_of(table):
    return Counter(r.doc_id for r in table.select("doc_id").collect())


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 60)])
def test_similar_documents_equal_brute_force(docs, rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall((text or "").lower())
        runs = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        if i is not None:
            sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    found = jaccard.similar_documents(docs, width, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard.without_near_copies(docs, width, percent)
    assert kept.columns == docs.columns
    assert ids_of(kept) == Counter([None, *(i for i in sets if group[i] == i)])


def test_packing_is_an_exact_round_trip(docs, rows):
    whole = Tokenizer.from_file(packing.default_tokenizer())
    placed = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    texts = {r[0]: r[1] for r in rows}
    length = Counter()
    for r in placed:
        ids = np.array(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        piece = ids[r.start : r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (packing.zlib.crc32(piece.tobytes()), len(ids))
        length[r.doc_id] += r.length
    assert all(length[r.doc_id] == r.doc_tokens for r in placed)
    by_sequence = itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id)
    for _, pieces in by_sequence:
        at = 0
        for r in pieces:
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY


def test_packing_keeps_added_tokens(spark):
    # Made-up texts that hold the tokenizer's own marks, alone, within words and in capitals.
    texts = ["one <|endoftext|> two", "end.<|endoftext|>The next<|startoftext|>", "<|ENDOFTEXT|> <|endoftext|><|endoftext|>"]
    whole = Tokenizer.from_file(packing.default_tokenizer())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.ids_crc32, r.doc_tokens) for r in packing.pack_documents(docs, packing.default_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [packing.END_ID], "<u4")
        assert found[i] == (packing.zlib.crc32(ids.tobytes()), len(ids))


def test_fill_comes_closest_to_the_room():
    draw = random.Random(3)
    for _ in range(200):
        lengths = sorted({draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}.items(), reverse=True)
        room = draw.randint(1, 60)
        used = packing.fill(lengths, room)
        sums = {sum(n * v for n, (v, _) in zip(times, lengths)) for times in itertools.product(*(range(m + 1) for _, m in lengths))}
        assert all(used.get(v, 0) <= m for v, m in lengths)
        assert sum(v * n for v, n in used.items()) == max(s for s in sums if s <= room)


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    chosen = mixing.choose_copies(docs)
    found = chosen.collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(names, mixing.source_targets([sizes[n] for n in names])))
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    largest = Counter({s: max(len(WORD.findall(t or "")) for _, t, x in rows if x == s) for s in sizes})
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    again = mixing.choose_copies(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert ids_of(mixed) == Counter({r.doc_id: 1 if r.doc_id is None else r.copies for r in found if r.copies or r.doc_id is None})


def test_mix_makes_up_for_very_long_documents(spark):
    # Sources of about equal size; one of short documents fills several groups, the others less than one each.
    usual = {"a": 100, "b": 10, "c": 100, "d": 100, "e": 100, "f": 100}
    table = [(s, "w " * words) for s, each in usual.items() for words in [20_000] + [each] * (90_000 // each)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(table)], "doc_id bigint, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.choose_copies(docs).collect():
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    missed = {s: round(abs(taken[s] - target[s])) for s in usual}
    assert all(missed[s] <= usual[s] for s in usual), missed


def test_shards_only_grow(docs, rows):
    found = sharding.shard_documents(docs).collect()
    assert len(found) == len(rows)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, sharding.SHARDS) for r in found)
    keys = np.arange(60_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert np.bincount(sharding.jump_hash(keys, 6)).min() > 9_500


def test_classifiers_tell_held_out_texts_apart(spark):
    # Good prose against shouting; harmless prose against prose with invented insults.
    texts = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! "), 1 - i % 3 // 2) for i in range(600)]
    table = [(i, t + (" blorgface zmuck" if toxic else ""), i % 2, toxic) for i, t, toxic in texts]
    both = spark.createDataFrame(table, "doc_id bigint, text string, quality int, toxic int")
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        truth = {r[0]: r[2 if label == "quality" else 3] for r in table}
        held = [r for r in score(both.select("doc_id", "text"), both).collect() if r.held_out]
        assert len(held) > 80
        assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97


def test_classifiers_score_odd_rows(spark, docs, labels, rows):
    for score in (quality.score_quality, toxicity.score_toxicity):
        for known in (labels, labels.limit(0)):
            found = score(docs, known).collect()
            assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    kept = toxicity.harmless_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns


def test_search_equals_brute_force(docs, rows):
    words = {i: WORD.findall(t.lower()) for i, t, _ in rows if t is not None and i is not None}
    held, n = Counter(w for ws in words.values() for w in set(ws)), len(words)
    mean = sum(map(len, words.values())) / n
    found = search.search_documents(docs, docs.where("doc_id % 20 = 0")).collect()
    for q in (i for i in words if i % 20 == 0):
        scores = {}
        for i, ws in words.items():
            tf, norm = Counter(ws), 1.2 * (0.25 + 0.75 * len(ws) / mean)
            score = sum(math.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * tf[w] * 2.2 / (tf[w] + norm) for w in set(words[q]) if tf[w])
            if score and i != q:
                scores[i] = score
        mine = sorted((r.rank, r.score) for r in found if r.query_id == q)
        assert np.allclose([s for _, s in mine], sorted(scores.values(), reverse=True)[:10])


def test_search_stores_documents_once_for_all_blocks_of_queries(spark, docs, monkeypatch):
    asked = docs.where("doc_id % 3 = 0")

    def found():
        return search.search_documents(docs, asked)

    whole = sorted(map(tuple, found().collect()))
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    monkeypatch.setattr(search, "SHARD", 16)
    divided = found()
    assert sorted(map(tuple, divided.collect())) == whole
    # No row is copied for each block or shard before it is stored.
    assert "Generate explode" not in divided._jdf.queryExecution().optimizedPlan().toString()


def test_nearest_vectors_find_most_true_neighbours(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((900, 16)))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()
    hits = total = 0
    for q, v in (x for x in vectors if x[0] % 100 == 0):
        true = sorted((math.dist(v, w), i) for i, w in vectors if i != q)[:10]
        mine = [(r.score, r.vec_id) for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(mine) == 10 and mine == sorted(mine)
        hits, total = hits + len({i for _, i in true} & {i for _, i in mine}), total + 10
    assert hits / total >= 0.9


def test_archives_are_a_round_trip(spark):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(3, "http://a/1", body), (1, "http://a/2\r\nx", body), (2, None, body), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short")]
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert len(captures) == len(pages)
    for c in captures:
        page = int(re.match(r"page-id: (\d+)", c.metadata.head)[1])
        assert c.request.uri == c.response.uri
        assert (c.response.type, bytes(c.response.payload)) == (("revisit", b"") if page in (2, 3) else ("response", html[page]))


def test_archives_keep_pages_with_repeated_or_missing_ids(spark):
    shared, other = "<p>shared</p>" * 20, "<p>other</p>" * 20
    pages = [(1, "u1", shared), (5, "u5", shared), (5, "u5", other), (5, "u6", other), (None, "u7", shared), (None, "u8", "short")]
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    payload = {c.response.record_id: bytes(c.response.payload).decode() for c in captures}
    assert len(payload) == len(pages)
    found = Counter()
    for c in captures:
        page = re.match(r"page-id: (\d+)", c.metadata.head)
        assert c.request.uri == c.response.uri == c.metadata.uri
        found[page and int(page[1]), c.response.uri, payload[c.response.refers_to or c.response.record_id]] += 1
    assert found == Counter(pages)
    assert sum(p == shared for p in payload.values()) == 1


def test_only_the_longest_conversations_are_rendered(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    log = [(1, t, *said[t]) for t in range(2)] + [(2, t, *said[t]) for t in range(4)] + [(3, t, *said[t]) for t in range(4)]
    log += [(4, 0, "user", "hello"), (4, 0, "user", "hello"), (5, 0, "user", "hello"), (5, 1, "assistant", "hi"), (None, 0, "user", "x")]
    found = chat.render_conversations(spark.createDataFrame(log, "conv_id bigint, turn int, role string, text string"))
    texts = {r.conv_id: r.text for r in found.collect()}
    assert set(texts) == {2, 5}
    assert texts[5] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"


def test_membership_splits_the_table(spark):
    table = spark.createDataFrame([(i, "t") for i in [*range(50), 3, None]], "doc_id bigint, text string")
    ids = spark.createDataFrame([(i,) for i in (3, 7, 7, 99, None)], "x bigint")
    assert ids_of(membership.rows_listed(table, "doc_id", ids)) == Counter({3: 2, 7: 1})
    assert ids_of(membership.rows_not_listed(table, "doc_id", ids)) == Counter([None, *(i for i in range(50) if i not in (3, 7))])


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    log = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages, path)
    results = [
        jaccard.similar_documents(none), packing.pack_documents(none, packing.default_tokenizer()), mixing.choose_copies(none),
        sharding.shard_documents(none), quality.score_quality(none, labels), toxicity.score_toxicity(none, labels),
        search.search_documents(none, none), neighbours.nearest_vectors(vectors, vectors), chat.render_conversations(log),
        warc.assemble_captures(warc.read_records(spark, path)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_packing_holds_little_more_than_the_text():
    # Made-up text: a thousand equal documents of short words, 7 MB in all.
    text = "a few short words again and again, " * 200
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": [text] * 1000})
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tracemalloc.start()
    try:
        pieces = sum(map(len, packing._pieces(iter([batch]), definition)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pieces == 1000
    assert peak < 5 * len(text) * 1000


def test_packing_holds_few_words_as_strings():
    # Made-up words: 400,000 different ones, 3 MB in all.
    words = ["".join(w) for w in itertools.islice(itertools.product("bcdfghklmnprstvw", "aeiou", "bdgklmnprst", "aeiou", "bcdfgklmnprstvz", "aeiou", "nrst"), 400_000)]
    texts = [" ".join(words[i : i + 400]) for i in range(0, len(words), 400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tracemalloc.start()
    try:
        pieces = sum(map(len, packing._pieces(iter([batch]), definition)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pieces >= len(texts)
    assert peak < 28 * sum(map(len, texts))
