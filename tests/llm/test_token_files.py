"""Token files: an exact round trip, keyed access and files left by lost tasks."""

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from supplyops.llm import token_files
from supplyops.llm.token_files import KeyIndex, read_documents, read_manifest, write_token_files

SCHEMA = "doc_id long, text string, tokens string, key string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="token-files-"), "out")


def test_round_trip_in_order(spark, tokenizer_file):
    rng = random.Random(12)
    texts = ["", None, " ", "It's  3 o'clock\n\n\tnow <|endoftext|> ok", "é ñ ß 漢字 🙂", "word " * 9000]
    texts += [" ".join(rng.choice(["the", "Übung", "x1", "--"]) for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    ids = rng.sample(range(-10**15, 10**15), len(texts))
    folder = _folder()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in zip(ids, texts)], SCHEMA).repartition(5)
    manifest = write_token_files(docs, folder, tokenizer_file)
    open(os.path.join(folder, "000000-left-by-a-lost-task.ids"), "wb").close()
    got = {r.doc_id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in read_documents(spark, folder, docs).collect()}
    tokenizer, before = Tokenizer.from_file(tokenizer_file), 0
    for doc_id, text in sorted(zip(ids, texts)):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got.pop(doc_id) == (before, expected)
        before += len(expected)
    assert not got
    assert manifest.groupBy().sum("documents", "ids").first()[:] == (len(texts), before)
    stored = b"".join(open(os.path.join(folder, f"{r.shard}.ids"), "rb").read() for r in manifest.orderBy("shard").collect())
    assert len(stored) == 2 * before


def test_slices_of_long_texts_give_the_same_ids(tokenizer_file, monkeypatch):
    encoder = token_files.Encoder(open(tokenizer_file, encoding="utf-8").read())
    text = "It's 12 o'clock, she said.  Übung macht den Meister <|endoftext|> \n\n漢字 漢字 x_1 _y   end..\n .\x1c\u00a0x \t.\r\n" * 40
    monkeypatch.setattr(token_files, "SLICE_CHARS", 25)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 5)
    slices = list(encoder.encode(text))
    assert len(slices) > 50 and np.frombuffer(b"".join(slices), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_index_is_minimal_and_knows_its_keys(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(-2**62, 2**62, n))
    index = KeyIndex.from_bytes(KeyIndex.build(keys, np.arange(1, len(keys) + 1)).to_bytes())
    first, copies = index.find(keys)
    assert len(index.entries) == len(keys) and first.tolist() == list(range(len(keys))) and (copies == 1).all()
    assert not index.find(np.setdiff1d(rng.integers(-2**62, 2**62, 5000), keys))[1].any()


def test_repeated_unknown_and_null_keys(spark, tokenizer_file):
    folder = _folder()
    docs = spark.createDataFrame([(5, "one", "", ""), (5, "two", "", ""), (None, "lost", "", ""), (9, "three", "", "")], SCHEMA)
    write_token_files(docs, folder, tokenizer_file)
    wanted = spark.createDataFrame([(5,), (5,), (None,), (7,), (-3,), (99,)], "doc_id long")
    got = sorted((r.doc_id, r.start, len(r.tokens)) for r in read_documents(spark, folder, wanted).collect())
    assert [r[0] for r in got] == [5, 5] and got[0][1] == 2 and got[1][1] == 4


def test_empty_table(spark, tokenizer_file):
    folder = _folder()
    docs = spark.createDataFrame([], SCHEMA)
    assert write_token_files(docs, folder, tokenizer_file).count() == 0
    assert read_documents(spark, folder, docs).count() == 0 and read_manifest(spark, folder).count() == 0


def test_texts_encoded_together_keep_their_ids_and_share_their_words(tokenizer_file):
    """Made-up texts with all kinds of white space; every part of a word is encoded once."""
    encoder = token_files.Encoder(open(tokenizer_file, encoding="utf-8").read())
    tokenizer, seen, rng = encoder.tokenizer, [], random.Random(4)

    class Counting:
        def encode_batch_fast(self, words, **options):
            seen.extend(words)
            return tokenizer.encode_batch_fast(words, **options)
    encoder.tokenizer = Counting()
    signs = [" ", " ", "\n", "\t", " ", "\x1c", "a", "É", "1", "½", ".", ",", "'s", "<|endoftext|>", "漢", "_"]
    texts = ["", "word word, word.\nword", *("".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000))]
    ids, ends = encoder.encode_together(pa.array(texts, pa.large_string()), b"\2\0")
    expected = [tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]
    assert np.frombuffer(ids, "<u2").tolist() == sum(expected, []) and ends.tolist() == np.cumsum([2 * len(e) for e in expected]).tolist()
    assert len(seen) == len(set(seen)) and " word," not in seen


def test_long_texts_stand_alone(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_CHARS", 10)
    monkeypatch.setattr(token_files, "GROUP_CHARS", 12)
    texts = ["a" * n for n in (5, 6, 4, 11, 3, 12, 12, 0, 10)]
    groups = [[len(text) for text in group.to_pylist()] for group in token_files._groups(pa.array(texts))]
    assert groups == [[5, 6], [4], [11], [3], [12], [12], [0, 10]]
