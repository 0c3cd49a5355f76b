"""Operators against brute-force versions on small rows."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyops.operators.dedupe import first_per_key
from supplyops.operators.impute import approx_median, exact_median
from supplyops.operators.integrity import reference_check
from supplyops.operators.ordering import ntile, rank_desc, running_totals
from supplyops.operators.sampling import sample_fraction


@pytest.mark.parametrize("values", [[1, 2, 3, 10, None], [5], [], [2, 2, 2, 9], list(range(1, 1001)),
                                    [random.Random(7).randint(0, 50) for _ in range(3001)]])
def test_exact_median_interpolates(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values] or [(None,)], "v double")
    got = df.select(exact_median(df, "v")).first()[0]
    present = [v for v in values if v is not None]
    assert got == (statistics.median(present) if present else None)


def test_exact_median_of_money_keeps_the_half_cent(spark):
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("1.02"),)], "v decimal(18,2)")
    assert df.select(exact_median(df, "v")).first()[0] == Decimal("1.015")


def test_approx_median_lies_in_the_middle_band(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    m = df.select(approx_median(df, "v")).first()[0]
    share = sum(1 for v in values if v <= m) / len(values)
    assert 0.49 <= share <= 0.51


def test_first_per_key_keeps_the_earliest_arrival(spark):
    rows = [(1, "a", (f"f{i % 3}", 0, i)) for i in range(10)] + [(2, "b", ("f9", 0, 0)), (2, "c", ("f0", 0, 5))]
    df = spark.createDataFrame(rows, "k long, v string, _seq struct<file:string, block:long, row:long>")
    got = sorted(tuple(r) for r in first_per_key(df.repartition(5), ["k"]).collect())
    assert got == [(1, "a"), (2, "c")]


def _brute_positions(values):
    return {k: i for i, k in enumerate(sorted(values, key=lambda x: (-x[1], x[0])))}


def test_running_totals_match_a_global_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], weight=F.col("v"), buckets=5)
    w = Window.orderBy(F.col("v").desc(), F.col("id")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("_upto", F.sum("v").over(w))
    assert sorted((r["id"], r["_upto"]) for r in got.collect()) == sorted(
        (r["id"], r["_upto"]) for r in want.collect())
    assert {r["_grand"] for r in got.collect()} == {sum(v for _, v in rows)}


@pytest.mark.parametrize("n", [0, 1, 3, 6, 7, 101])
def test_ntile_matches_sql_ntile(spark, n):
    rows = [(i, (i * 37) % 11) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v long") if rows else spark.createDataFrame([], "id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ntile(df, order, 4, "t", buckets=3)
    want = df.withColumn("t", F.ntile(4).over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "t").collect())) == sorted(map(tuple, want.select("id", "t").collect()))


def test_six_rows_make_tiles_of_two_two_one_one(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(6)], "id long, v long")
    got = ntile(df, [F.col("v").desc(), F.col("id")], 4, "t")
    sizes = sorted(r["count"] for r in got.groupBy("t").count().collect())
    assert sizes == [1, 1, 2, 2]


def test_rank_desc_matches_sql_rank_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rng.randint(0, 15)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = rank_desc(df, ["g"], "v", ["id"], "r", buckets=4)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(map(tuple, want.select("id", "r").collect()))


def test_sample_has_exact_size_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(2150)], "order_id long, x long")
    a = sample_fraction(df, ["order_id"], 0.07, seed=11)
    b = sample_fraction(df.repartition(13), ["order_id"], 0.07, seed=11)
    ids_a = sorted(r[0] for r in a.select("order_id").collect())
    assert len(ids_a) == round(0.07 * 2150) == len(set(ids_a))
    assert ids_a == sorted(r[0] for r in b.select("order_id").collect())
    c = sample_fraction(df, ["order_id"], 0.07, seed=12)
    assert ids_a != sorted(r[0] for r in c.select("order_id").collect())


def test_reference_check_counts_nulls_and_orphans(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,)], "k long")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    r = reference_check(child, "k", parent, "id").first()
    assert (r.rows_checked, r.null_rows, r.orphan_rows) == (6, 1, 2)


def test_per_group_sample_sizes(spark):
    rows = [("hot" if i % 3 else f"g{i % 4}", i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, order_id long")
    got = sample_fraction(df, ["order_id"], 0.1, seed=3, by=["g"])
    sizes = {r.g: r["count"] for r in got.groupBy("g").count().collect()}
    want = {}
    for g, _ in rows:
        want[g] = want.get(g, 0) + 1
    assert sizes == {g: round(0.1 * n) for g, n in want.items() if round(0.1 * n) > 0}
    again = sample_fraction(df.repartition(7), ["order_id"], 0.1, seed=3, by=["g"])
    assert sorted(r.order_id for r in got.collect()) == sorted(r.order_id for r in again.collect())
