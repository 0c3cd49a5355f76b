"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyops.llm import hard_negatives as mining
from supplyops.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def all_pairs(rows, every):
    """``rows``: (vec_id, vector, label), usable and without repeats."""
    vectors = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = set()
    for anchor in (i for i in vectors if i % every == 0):
        ranked = sorted((-int(vectors[anchor] @ vectors[i]), i) for i in vectors if i != anchor)
        for negated, positive in [r for r in ranked if labels[r[1]] == labels[anchor]][:5]:
            fits = [(-s, i) for s, i in ranked if labels[i] != labels[anchor] and 80 * -negated <= 100 * -s <= 100 * -negated][:5]
            out |= {(anchor, positive, rank, i, -negated, s) for rank, (s, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("size, clusters", [(900, 900), (900, 12), (12, 12)])
def test_equals_all_pairs(spark, monkeypatch, size, clusters):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(size + clusters)
    centres = rng.normal(size=(clusters, 24))
    vectors = centres[rng.integers(clusters, size=size)] + rng.choice([0, 0.3], (size, 1)) * rng.normal(size=(size, 24))
    vectors *= rng.choice([0.05, 0.2], (size, 1))
    rows = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]
    got = hard_negatives(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(rows, 10)
    assert got or size == 12


def test_unusable_rows_and_repeats(spark):
    near, far = [1.0, 0.0], [0.9, 0.1]
    rows = [(0, near, 1), (1, near, 1), (2, far, 2), (2, far, 2), (3, None, 2), (4, [None, 1.0], 2), (5, [float("nan"), 1.0], 2),
            (6, [float("inf"), 1.0], 2), (7, far, None), (None, far, 2), (8, [0.0, 0.0], 2), (9, [-1.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
