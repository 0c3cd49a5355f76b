"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from supplyops.llm.components import connected_components
from supplyops.llm.hashing import shingle_set, word_hashes
from supplyops.llm.near_duplicates import near_duplicates, sketch

SCHEMA = "doc_id long, text string, component string, key string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed=3):
    """Made-up texts: groups of drifting copies, exact copies, short, empty and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["Übung", "le", "Data", "x", "then"]) + str(rng.randrange(400))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rng.random() < .3 else base
    texts += ["a b c", "A  b\tC", "a b", "b a", "", " \n", None, None, "a b c", "a b c d e f g", "a b c d e f h"]
    texts += [texts[0].upper() if texts[0].isascii() else texts[0], "w " * 5000, "w " * 5001]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_components_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA).repartition(3)
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
        assert got == brute_force(rows, size, percent)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("supplyops.llm.near_duplicates.BLOCK_DOCUMENTS", 5)
    rows = corpus(8)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b", "", ""), (4, "a b", "", ""), (4, "a b", "", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (4, 4, True), (4, 4, True)]


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 3000):
        both = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        own = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        a, b = np.concatenate((both, own[:size])), np.concatenate((both, own[size:]))
        assert abs((sketch(a, 1200) == sketch(b, 1200)).mean() - 0.5) < 0.1
        assert (sketch(a, 300) == sketch(a[::-1].copy(), 300)).all()


def test_sliced_hashing_equals_whole(monkeypatch):
    text = " Ein Wort  und\nnoch eins " * 50
    whole = word_hashes(text)
    monkeypatch.setattr("supplyops.llm.hashing.SLICE_BYTES", 40)
    assert (word_hashes(text) == whole).all() and len(whole) == 250
    assert len(shingle_set(whole, 3)) == 5


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(None, 3), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 60)}}
