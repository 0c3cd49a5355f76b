"""Repeated passages: chunks resist insertions, and removing what is reported loses nothing."""

import random

import numpy as np

from supplyops.llm import chunk_dedup
from supplyops.llm.chunk_dedup import GEAR, chunk_ends, gear_hashes, repeated_passages

SCHEMA = "doc_id long, text string, start string, ends string"


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefgéü") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_rolling_hash_and_slices(monkeypatch):
    data = prose(random.Random(1), 400).encode()
    value, expected = 0, []
    for byte in data:
        value = (2 * value + int(GEAR[byte])) % 2**64
        expected.append(value)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    whole = chunk_ends(data)
    monkeypatch.setattr(chunk_dedup, "SLICE_BYTES", 100)
    assert chunk_ends(data) == whole and whole[-1] == len(data)
    assert chunk_ends(b"") == [] and chunk_ends(b"x" * 1000)[-1] == 1000


def test_insertions_move_no_distant_boundary():
    data = prose(random.Random(2), 800).encode()
    chunks = lambda d: {d[a:b] for a, b in zip([0, *chunk_ends(d)], chunk_ends(d))}
    old, new = chunks(data), chunks(b"inserted " + data[:2000] + b"?" + data[2000:])
    assert len(old - new) < 12 < len(old) / 4


def test_passages(spark):
    rng = random.Random(3)
    passages = [prose(rng, 60) for _ in range(20)]
    rows = [(2 * k + side, f"{prose(rng, 50)} {p} {prose(rng, 70)}") for k, p in enumerate(passages) for side in (0, 1)]
    rows += [(100 + k, prose(rng, 90)) for k in range(20)] + [(200, None), (201, ""), (None, rows[0][1]), (100, None)]
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in rows], SCHEMA).repartition(3)
    found = repeated_passages(docs).collect()
    texts = {i: t.encode() for i, t in rows if t}
    assert {r.doc_id for r in found} == {2 * k + 1 for k in range(20)}
    for r in found:
        assert r.first_doc_id == r.doc_id - 1
        assert texts[r.doc_id][r.start:r.start + r.length] in texts[r.first_doc_id]
    assert repeated_passages(docs.limit(0)).count() == 0
