"""Packing: every token lies in one piece, sequences have no gaps, padding stays small."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from supplyops.llm.packing import SumOfSquaresPacker, pack_documents

SCHEMA = "doc_id long, text string, tokens string"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_round_trip_equals_tokenizer(spark, folder):
    rng = random.Random(4)
    texts = ["", None, "It's  3 o'clock\n\n\tnow <|endoftext|> ok", "é ñ ß 漢字 🙂", " ", "word " * 9000]
    texts += [" ".join(rng.choice(["the", "Übung", "x1", "--"]) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        ids = [x for _, part, _ in own for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _, _ in own] == [sum(len(p) for _, p, _ in own[:k]) for k in range(len(own))]
        assert {n for _, _, n in own} == {len(ids)}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_very_long_runs_of_white_space(spark, folder):
    texts = ["It's " + " " * 1_000_000 + "here <|endoftext|> Übung 漢字", "\n" * 1_000_000]
    pieces = defaultdict(list)
    for r in pack_documents(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), f"{folder}/byte_bpe_50k.tiktoken").collect():
        pieces[r.doc_id].append((r.start, r.tokens))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(tokens for _, tokens in sorted(pieces[i])), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_level_array_fills_exact_gaps_first():
    packer = SumOfSquaresPacker(10)
    assert list(packer.add("a", np.zeros(7, np.uint32))) == []
    assert list(packer.add("b", np.zeros(4, np.uint32))) == []
    window, = packer.add("c", np.zeros(3, np.uint32))
    assert [piece[0] for piece in window] == ["a", "c"]
    assert packer.counts.sum() == 1 and packer.counts[4] == 1
    assert [len(w[0][2]) for w in packer.add("d", np.zeros(20, np.uint32))] == [10, 10]
    assert [[len(p[2]) for p in w] for w in packer.finish()] == [[4]]


def test_open_windows_stay_few_however_many_documents_come():
    rng = np.random.default_rng(2)
    packer = SumOfSquaresPacker(256)
    closed = [sum(len(list(packer.add(i, np.zeros(rng.integers(1, 200), np.uint32)))) for i in range(10_000)) for _ in range(3)]
    assert packer.counts.sum() < 0.02 * sum(closed)


def test_empty_table(spark, folder):
    assert pack_documents(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.tiktoken").count() == 0
