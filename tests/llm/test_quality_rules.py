"""Quality counts against a brute-force version; verdicts on unseen documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from supplyops.llm.quality_rules import bucket_counts, judge_quality

SCHEMA = "doc_id long, text string, words string, score string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up prose, and the same prose spoilt by symbols or repetition."""
    rng = random.Random(6)
    word = lambda: rng.choice("the of wind river stone old light quiet morning under a in".split())
    rows = []
    for i in range(400):
        words = [word() + rng.choice(["", "", "s", "ing"]) for _ in range(rng.randrange(12, 60))]
        if i % 5 == 0:
            words = [w + rng.choice(["***", "&&", "|<>"]) for w in words]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    odd = [None, "", " \n\t ", "a b c d e a b c d e", "x " * 30, "same line\nsame line\n\n\nsame line \nnew", "  é ü 漢字 \x0b z\x1f",
           "one two three four five six seven eight nine ten " * 3, "word " * 30_000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_counts_and_verdicts(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in rows], SCHEMA).repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 5] + [(None,)], "doc_id long")
    found = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r = found[i]
        if len(text or "") < 100_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(text), text
        assert not (r.kept and r.base_failed)
    assert found[1008].n_repeat_words == 30_000
    unseen = [r for i, r in found.items() if 200 <= i < 400 and not r.base_failed]
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in unseen) >= 0.97 * len(unseen)


def test_no_trusted_documents_and_empty_table(spark):
    nobody = spark.createDataFrame([], "doc_id long")
    assert judge_quality(spark.createDataFrame([], SCHEMA), nobody).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f g h i j k", "", ""), (1, "a", "", "")], SCHEMA)
    assert sorted(r.kept for r in judge_quality(docs, nobody).collect()) == [False, True]


def test_every_trusted_document_counts(spark):
    """Of 24,000 trusted documents, the 4,000 whose ids have the largest hashes use words of their own."""
    ids = [r.id for r in spark.range(24_000).orderBy(F.xxhash64("id")).collect()]
    prose = lambda seed, start: " ".join(f"{start}{random.Random(seed * 20 + k).randrange(50)}" for k in range(12))
    rows = [(i, prose(i, "common" if place < 20_000 else "seldom")) for place, i in enumerate(ids)]
    docs = spark.createDataFrame(rows + [(i, prose(i, "raw")) for i in range(24_000, 36_000)], "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(docs, spark.range(24_000).withColumnRenamed("id", "doc_id")).where("kept").collect()}
    assert len(kept & set(ids[20_000:])) > 3_800 and not any(i >= 24_000 for i in kept)


def test_texts_are_shuffled_once_at_any_size(spark):
    """Few trusted documents are joined as many are, and words are counted after the join only."""
    docs = spark.createDataFrame([(1, "a b a"), (2, "a"), (3, None)], "doc_id long, text string")
    counts = bucket_counts(docs, spark.createDataFrame([(1, True)], "doc_id long, trusted boolean"))
    assert sorted((r.raw, r.trusted) for r in counts.where("bucket is not null").collect()) == [(1, 1), (1, 1), (1, 1), (3, 2)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "xxhash64" in line]
