"""Loads one after the other give the tables of a single run. Which rows arrive when is made up for the tests."""

import tempfile

import pytest
from pyspark.sql import functions as F

from supplyops.plans import cleaning, increments
from supplyops.sources.tables import SEQ, read_raw
from tests.helpers import data_dir, rows_of_spark

TABLES = ("categories", "products", "suppliers", "inventory", "purchase_order_items")


@pytest.mark.parametrize("cut", [0, 150, 10**9])
def test_loads_equal_one_run(spark, cut):
    state = tempfile.mkdtemp(prefix="loads-")
    raw = {t: read_raw(spark, data_dir("odd"), t) for t in TABLES}
    loads = [{t: df.where(condition) for t, df in raw.items()} for condition in (F.col(f"{SEQ}.row") < cut, F.col(f"{SEQ}.row") >= cut)]
    increments.add_load(spark, loads[0], state, buckets=3)
    report = {r.table_name: r for r in increments.add_load(spark, loads[1], state, buckets=3).collect()}
    whole = {t: rows_of_spark(cleaning.clean_table(raw[t], t)) for t in TABLES}
    assert {t: rows_of_spark(df) for t, df in increments.loaded_tables(spark, state, *TABLES).items()} == whole
    for table, r in report.items():
        assert r.known_rows + r.added == len(whole[table]) and r.arrived == loads[1][table].count() == r.added + r.repeats
    again = increments.add_load(spark, loads[1], state, buckets=3)
    assert again.agg(F.sum("added")).first()[0] == 0


def test_a_stopped_load_leaves_no_trace(spark, monkeypatch):
    state = tempfile.mkdtemp(prefix="loads-")
    raw = {t: read_raw(spark, data_dir("odd"), t) for t in ("suppliers", "products")}

    def stop(rows, name):
        if name == "suppliers":
            raise RuntimeError("stopped on purpose")
        return rows
    with monkeypatch.context() as patch:
        patch.setattr(increments, "cut_lineage", stop)
        with pytest.raises(RuntimeError):
            increments.add_load(spark, raw, state, buckets=2, parallel=1)
    assert increments.loaded_tables(spark, state, "products")["products"].count() == 0
    report = {r.table_name: tuple(r)[1:4:2] for r in increments.add_load(spark, raw, state, buckets=2).collect()}
    assert report == {t: (0, cleaning.clean_table(df, t).count()) for t, df in raw.items()}


def test_only_touched_buckets_are_read(spark):
    state = tempfile.mkdtemp(prefix="loads-")
    raw = read_raw(spark, data_dir("odd"), "suppliers")
    increments.add_load(spark, {"suppliers": raw}, state, buckets=8)
    stored = increments._stored(spark, state, "suppliers")
    plan = stored.where(F.col("_bucket").isin([3])).select("supplier_id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_bucket" in plan.split("PartitionFilters")[1].split("]")[0]


def test_new_rows_take_one_shuffle(spark):
    state = tempfile.mkdtemp(prefix="loads-")
    raw = read_raw(spark, data_dir("odd"), "suppliers")
    increments.add_load(spark, {"suppliers": raw.where(F.col(f"{SEQ}.row") < 20)}, state, buckets=2)
    fresh = increments.new_rows(raw, increments._stored(spark, state, "suppliers"), "suppliers")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_a_load_is_counted_while_it_is_stored(spark, monkeypatch):
    state = tempfile.mkdtemp(prefix="loads-")
    raw = read_raw(spark, data_dir("odd"), "suppliers")
    count, counted = type(raw).count, []
    monkeypatch.setattr(type(raw), "count", lambda df: counted.append(df.columns) or count(df))
    for rows in (raw, raw.where(F.col(f"{SEQ}.row") == 0), raw.where("false")):
        counted.clear()
        report = increments.add_load(spark, {"suppliers": rows}, state, buckets=64).first()
        assert len(counted) <= 1  # only rows in folders that the load doesn't touch are counted apart
        assert report.arrived == count(rows)
        assert report.known_rows + report.added == count(increments.loaded_tables(spark, state, "suppliers")["suppliers"])


def test_counts_with_null_keys(spark):
    state = tempfile.mkdtemp(prefix="loads-")
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, "a")], "category_id long, category_name string")
    more = spark.createDataFrame([(None, "a"), (None, None), (None, None), (2, "c")], "category_id long, category_name string")
    assert tuple(increments.add_load(spark, {"categories": rows}, state, buckets=2).first())[1:] == (0, 4, 3, 1)
    assert tuple(increments.add_load(spark, {"categories": more}, state, buckets=2).first())[1:] == (3, 4, 2, 2)
