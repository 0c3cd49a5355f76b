"""Benchmark search: block-max WAND against scoring every item, and planted leaks."""

import random

from supplyops.llm import decontamination
from supplyops.llm.decontamination import ItemIndex, find_leaks, terms_of
from supplyops.llm.hashing import word_hashes

SCHEMA = "doc_id long, text string, item_id string, score string"
WORDS = [a + b for a in ("ka", "ri", "mo", "tu", "sen") for b in ("la", "no", "", "vi", "x")]


def text(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


def test_search_returns_every_item_above_the_threshold(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_POSTINGS", 3)
    rng = random.Random(5)
    index = ItemIndex([(i, text(rng, rng.randrange(5, 30))) for i in range(120)])
    for _ in range(60):
        terms = set(terms_of(word_hashes(text(rng, 150))).tolist()) & set(index.postings)
        scores = {}
        for term in terms:
            for number, weight in zip(*index.postings[term][:2]):
                scores[number] = scores.get(number, 0) + weight
        for threshold in (0.1, 0.25, 0.4):
            assert {i for i, _ in index.search(terms, threshold)} == {i for i, s in scores.items() if s >= threshold}


def test_leaks(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, text(rng, 25) + "\n" + text(rng, 6)) for i in range(30)] + [(30, None), (31, "one"), (32, ""), (None, text(rng, 25))]
    rows = [(k, text(rng, 200)) for k in range(40)] + [(100, None), (101, ""), (102, items[3][1]), (103, f"{text(rng, 77)} {items[4][1].upper()} {text(rng, 500)}"),
                                                      (104, items[5][1].split("\n")[0] + " " + "zz " * 50), (None, items[6][1]), (105, items[33][1])]
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in rows], SCHEMA).repartition(3)
    tests = spark.createDataFrame([(i, t, "") for i, t in items], "item_id long, text string, doc_id string")
    wanted = {(102, 3), (103, 4), (None, 6), (105, None)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == wanted
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 10)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == wanted
    assert find_leaks(docs, tests.limit(0)).count() == find_leaks(docs.limit(0), tests).count() == 0
