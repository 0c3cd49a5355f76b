"""Repeated lines: exact, normalised and edited ones."""

import random
import zlib

from supplyops.llm.line_dedup import repeated_lines, without_lines

SCHEMA = "doc_id long, text string, line string, cut_lines string"


def line(seed, words=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(["stone", "river", "light", "quiet", "Übung", "old"]) + str(rng.randrange(99)) for _ in range(words))


def test_repeats_are_found_and_cut(spark):
    a, b, c = line(1), line(2), line(3, 400)
    rows = [(1, f"{a}\nshort one\n{b}"), (2, f"{line(4)}\n{a.upper()}!\nshort one"), (3, a.replace(" ", " - ")),
            (4, f"{c}\n{line(5)}"), (5, c + "s"), (6, None), (7, ""), (8, "short one"), (None, a)]
    docs = spark.createDataFrame([(i, t, "clash", "x") for i, t in rows], SCHEMA).repartition(3)
    found = repeated_lines(docs)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1, 0), (3, 0, 1, 0), (5, 0, 4, 0)]
    left = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert left == {1: rows[0][1], 2: f"{line(4)}\nshort one", 4: rows[3][1], 6: None, 7: "", 8: "short one", None: a}


def test_small_edits_of_long_lines_meet_and_different_lines_stay(spark):
    """Of lines with one word in 200 changed, most must be found; lines of the same vocabulary are no repeats."""
    rows = []
    for k in range(60):
        words = line(100 + k, 200).split(" ")
        rows.append((2 * k, " ".join(words)))
        words[zlib.crc32(bytes([k])) % 200] = "changed"
        rows.append((2 * k + 1, " ".join(words)))
    found = repeated_lines(spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)).collect()
    assert all(r.doc_id == r.first_doc_id + 1 and r.first_doc_id % 2 == 0 for r in found)
    assert len(found) > 30


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_recall_against_comparing_all_lines(spark):
    """Of lines with about a tenth of their words changed, also where many variants of one line exist, nearly all are found."""
    rng, texts = random.Random(5), []
    for k in range(40):
        words = line(500 + k, 7 if k % 2 else 30).split(" ")
        for _ in range(5 if k == 1 else 2):
            changed = list(words)
            for at in rng.sample(range(len(words)), max(1, len(words) // 12)):
                changed[at] = changed[at][:-2] + rng.choice("xyz") * 2
            texts.append(" ".join(changed))
    near = {(j, i) for i, a in enumerate(texts) for j, b in enumerate(texts[:i])
            if a != b and abs(len(a) - len(b)) <= 5 and distance(a, b) <= max(len(a), len(b)) // 10}
    groups = {r.doc_id: r.first_doc_id for r in repeated_lines(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    together = sum(groups.get(a, a) == groups.get(b, b) for a, b in near)
    assert len(near) >= 40 and together >= 0.98 * len(near)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_lines(empty).count() == 0
    assert without_lines(empty, repeated_lines(empty)).columns == empty.columns
