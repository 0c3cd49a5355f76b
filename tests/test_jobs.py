"""Jobs that write outputs or have no single exact answer, on the sf0.001 tables."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.operators.dedupe import first_per_key
from supplyops.plans import cleaning, refresh, returns, sales
from supplyops.sources.tables import replace_table, write_table
from supplyops.sources.versions import current_version
from tests import builders as build
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _out():
    return tempfile.mkdtemp(prefix="supplyops-job-")


def test_clean_tables_writes_every_table_and_audits(spark, small):
    out = _out()
    report = jobs.clean_tables(spark, small, out)
    assert_same_rows(report, duck(small), cleaning.CLEAN_TABLES_AUDIT_SQL)
    for row in report.collect():
        assert row.rows_after <= row.rows_before
        written = spark.read.parquet(os.path.join(current_version(spark, out), row.table_name))
        assert written.count() == row.rows_after
    assert rows_of_spark(jobs.clean_tables(spark, small, out)) == rows_of_spark(report)


def test_clean_tables_are_replaced_as_one_set(spark, small, monkeypatch):
    out = _out()
    jobs.clean_tables(spark, small, out)
    source = cleaning.CleanTables(out)
    before, pinned = rows_of_spark(jobs.top_suppliers_by_spend(spark, source)), source.pinned(spark)

    def stop(kept):
        raise RuntimeError("stopped on purpose")
    with monkeypatch.context() as patch:  # a run that stops after some tables
        patch.setitem(cleaning.FINISHERS, "sales_returns", stop)
        with pytest.raises(RuntimeError):
            jobs.clean_tables(spark, data_dir("odd"), out)
    assert rows_of_spark(jobs.top_suppliers_by_spend(spark, source)) == before
    jobs.clean_tables(spark, data_dir("odd"), out)
    assert rows_of_spark(jobs.top_suppliers_by_spend(spark, source)) == rows_of_spark(jobs.top_suppliers_by_spend(spark, data_dir("odd"))) != before
    assert rows_of_spark(jobs.top_suppliers_by_spend(spark, pinned)) == before, "a pinned source keeps its version"


def test_clean_output_round_trips_through_parquet(spark, small):
    out = _out()
    df = jobs.clean_purchase_orders(spark, small)
    df.write.mode("overwrite").parquet(os.path.join(out, "po"))
    back = spark.read.parquet(os.path.join(out, "po"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert rows_of_spark(back) == rows_of_spark(df)


def test_approx_median_fill_is_in_the_middle_band(spark, small):
    approx = jobs.approx_unit_cost_median(spark, small)
    exact = jobs.clean_purchase_order_items(spark, small)
    raw = spark.read.parquet(os.path.join(small, "purchase_order_items.parquet"))
    filled_ids = [r.poi_id for r in raw.where(F.col("unit_cost").isNull()).select("poi_id").distinct().collect()]
    values = sorted(float(r.unit_cost) for r in first_per_key(
        raw, ["poi_id"]).where(F.col("unit_cost").isNotNull()).select("unit_cost").collect())
    fills = {float(r.unit_cost) for r in approx.where(F.col("poi_id").isin(filled_ids)).select("unit_cost").collect()}
    assert len(fills) <= 1
    for m in fills:
        share = sum(1 for v in values if v <= m) / len(values)
        assert 0.49 <= share <= 0.51
    present = approx.where(~F.col("poi_id").isin(filled_ids))
    assert rows_of_spark(present) == rows_of_spark(exact.where(~F.col("poi_id").isin(filled_ids)))


def test_approx_quartiles_stay_near_the_exact_buckets(spark, small):
    approx = {r.customer_id: r.customer_quartile for r in jobs.approx_customer_quartiles(spark, small).collect()}
    so = jobs.clean_sales_orders(spark, small).where("status = 'Delivered'")
    cust = jobs.clean_customers(spark, small)
    per = (so.groupBy("customer_id").agg(F.sum("total_amount").alias("r")).join(cust, "customer_id")
           .orderBy(F.col("r").desc(), "customer_id").collect())
    n = len(per)
    assert len(approx) == n
    exact = jobs.customer_quartiles(spark, small).collect()
    slack = max(1, int(0.01 * n) + 1)
    for pos, row in enumerate(per):
        diff = abs(approx[row.customer_id] - exact[pos].customer_quartile)
        assert diff == 0 or (diff == 1 and min(abs(pos - k * n / 4) for k in range(1, 4)) <= slack)
    quartiles = [approx[r.customer_id] for r in per]
    assert quartiles == sorted(quartiles)


def test_sample_is_exact_and_repeatable(spark, small):
    a = jobs.sample_delivered_orders(spark, small)
    b = jobs.sample_delivered_orders(spark, small)
    n = jobs.clean_sales_orders(spark, small).where("status = 'Delivered'").count()
    assert a.count() == round(0.07 * n)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert a.select("order_id").distinct().count() == a.count()


def test_chart_and_scoring_jobs_write_their_outputs(spark, small):
    out = _out()
    charts = jobs.chart_datasets(spark, small, out)
    assert charts.count() == 10
    for r in charts.collect():
        assert spark.read.parquet(os.path.join(current_version(spark, out), r.dataset)).count() == r.rows
    assert rows_of_spark(jobs.chart_datasets(spark, small, out)) == rows_of_spark(charts)
    pred = _out()
    cards = jobs.predictive_models(spark, small, pred)
    assert cards.columns == ["priority", "area", "finding", "action", "impact"]
    assert rows_of_spark(cards) == rows_of_spark(jobs.recommendations(spark, small))
    for name in ("vendor_risk_scores", "reorder_predictions", "recommendations"):
        assert os.path.isdir(os.path.join(current_version(spark, pred), name))


def test_publish_and_full_refresh(spark, small):
    loaded = jobs.publish_clean_tables(spark, small, database="supplyops_test", location=_out())
    counts = {r.table_name: r.rows_loaded for r in loaded.collect()}
    assert len(counts) == 11
    assert spark.table("supplyops_test.sales_orders").count() == counts["sales_orders"]
    out = _out()
    jobs.full_refresh(spark, data_dir("odd"), out, database="supplyops_refresh_test")
    steps = jobs.full_refresh(spark, small, out, database="supplyops_refresh_test")
    by_step = {}
    for r in steps.collect():
        by_step.setdefault(r.step, {})[r.name] = r.rows
    assert by_step["clean"] == by_step["publish"]
    assert len(by_step["charts"]) == 10


def test_publishing_levels_put_parents_first():
    from supplyops.plans.refresh import load_levels
    from supplyops.sources.schemas import REFERENCES, TABLE_ORDER

    levels = load_levels(list(TABLE_ORDER))
    position = {t: i for i, level in enumerate(levels) for t in level}
    assert sorted(position) == sorted(TABLE_ORDER)
    for child, _, parent, _ in REFERENCES:
        assert position[parent] < position[child]


def test_clean_tables_can_partition_outputs(spark, small):
    out = _out()
    jobs_report = cleaning.clean_tables(spark, small, out, tables=("sales_orders",),
                                        partition_by={"sales_orders": ["order_year"]})
    assert jobs_report.first().rows_after == spark.read.parquet(os.path.join(current_version(spark, out), "sales_orders")).count()
    assert any(name.startswith("order_year=") for name in os.listdir(os.path.join(current_version(spark, out), "sales_orders")))


def test_approx_quartile_buckets_have_near_equal_sizes(spark):
    got = jobs.approx_customer_quartiles(spark, data_dir("sf0.01"))
    sizes = {r.customer_quartile: r["count"] for r in got.groupBy("customer_quartile").count().collect()}
    n = sum(sizes.values())
    assert sorted(sizes) == [1, 2, 3, 4]
    for size in sizes.values():
        assert n / 4 - 0.01 * n <= size <= n / 4 + 0.01 * n


def test_returns_and_margin_by_hand(spark):
    """Made-up rows: product 1 belongs to supplier 7, product 2 to nobody."""
    orders = build.raw(spark, "sales_orders", [build.so(1, amount="100.00"), build.so(2, amount="50.00"),
                                               build.so(3, amount="30.00", product=2), build.so(4, amount="0.00")])
    returned = spark.createDataFrame([(1, Decimal(5)), (1, Decimal(6)), (2, Decimal(8))], "product_id long, refund_amount decimal(18,2)")
    owners = build.raw(spark, "product_suppliers", [dict(product_id=1, supplier_id=7)])
    found = returns.returns_by_supplier(orders, returned, owners, build.raw(spark, "suppliers", [build.supplier(7, "Seven")]))
    assert {tuple(r) for r in found.collect()} == {(7, "Seven", 3, 2, 11, 66.67), (None, None, 1, 1, 8, 100.0)}

    lines = build.raw(spark, "purchase_order_items", [
        dict(poi_id=1, product_id=1, quantity_ordered=1, unit_cost=Decimal("10.00")),
        dict(poi_id=2, product_id=1, quantity_ordered=3, unit_cost=Decimal("20.00")),
        dict(poi_id=3, product_id=1, quantity_ordered=9)])
    margins = sales.product_margin(orders, lines, build.raw(spark, "products", [build.product(1)]))
    assert {tuple(r) for r in margins.collect()} == {(1, "Part 1", 2, 150, 17.5, 115.0, 11500 / 150), (2, None, 1, 30, None, None, None)}


def test_single_outputs_replace_the_earlier_table(spark, small):
    out = _out()
    first = jobs.clean_warehouses(spark, small, out)
    files = set(first.inputFiles())
    assert rows_of_spark(spark.table("supplyops.warehouses")) == rows_of_spark(first)
    again = jobs.clean_warehouses(spark, data_dir("odd"), out)
    assert rows_of_spark(spark.table("supplyops.warehouses")) == rows_of_spark(again)
    assert files.isdisjoint(again.inputFiles())
    assert all(os.path.exists(f.removeprefix("file://")) for f in files), "earlier versions are left alone"


def test_written_scores_keep_their_order(spark, small):
    scores = [(-r.risk_score, r.supplier_id) for r in jobs.vendor_risk_scores(spark, small, _out()).collect()]
    assert scores == sorted(scores)
    months = [r.order_month for r in jobs.chart_monthly_revenue(spark, small, _out()).collect()]
    assert months == sorted(months)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_reports_take_tables_that_are_clean_already(spark, small, fmt):
    out = _out()
    for table, df in cleaning.load_clean(spark, small, "suppliers", "purchase_orders").items():
        write_table(df, os.path.join(out, table), fmt)
    for report in (jobs.supplier_delay_rates, jobs.supplier_performance_score):
        assert rows_of_spark(report(spark, cleaning.CleanTables(folder=out, fmt=fmt))) == rows_of_spark(report(spark, small))


def test_reports_take_a_catalog_database(spark, small):
    jobs.publish_clean_tables(spark, small, database="supplyops_reports_test", location=_out())
    source = cleaning.CleanTables(database="supplyops_reports_test")
    assert rows_of_spark(jobs.stock_status_summary(spark, source)) == rows_of_spark(jobs.stock_status_summary(spark, small))


def test_business_reports_store_what_each_report_gives(spark, small):
    got = {r.report: r.row_count for r in jobs.business_reports(spark, small, _out()).collect()}
    assert len(got) == 45
    for report in (jobs.supplier_monthly_spend, jobs.product_rank_in_category, jobs.warehouse_procurement_vs_sales):
        stored = spark.table(f"supplyops.{report.__name__}")
        assert rows_of_spark(stored) == rows_of_spark(report(spark, small))
        assert stored.count() == got[report.__name__]


def test_publishing_counts_rows_while_they_are_written(spark, small, monkeypatch):
    tables = cleaning.load_clean(spark, small, "categories", "warehouses", "suppliers")
    tables["warehouses"] = tables["warehouses"].where("false")
    wanted = {name: df.count() for name, df in tables.items()}
    monkeypatch.setattr(type(tables["suppliers"]), "count", None)  # no table is read again to count it
    loaded = refresh.publish_tables(spark, tables, "supplyops_counted_test", _out())
    assert dict(map(tuple, loaded.collect())) == wanted and wanted["warehouses"] == 0 < wanted["suppliers"]


def test_replaced_table_follows_its_columns(spark):
    out = _out()
    replace_table(spark.createDataFrame([(1,)], "a long"), "supplyops_columns.t", out)
    replace_table(spark.createDataFrame([("x", 2)], "b string, c int"), "supplyops_columns.t", out)
    assert spark.table("supplyops_columns.t").collect() == [("x", 2)] and spark.table("supplyops_columns.t").columns == ["b", "c"]
    dealt = replace_table(spark.createDataFrame([("y", 3)], "b string, c int"), "supplyops_columns.t", out, bucket_by="c", buckets=2)
    assert dealt.collect() == [("y", 3)]
    again = replace_table(spark.createDataFrame([("z", 4)], "b string, c int"), "supplyops_columns.t", out, bucket_by="c", buckets=2)
    assert again.collect() == [("z", 4)]
    spark.sql("CREATE TABLE supplyops_columns.own (a INT) USING parquet")
    with pytest.raises(ValueError):
        replace_table(spark.createDataFrame([("x",)], "b string"), "supplyops_columns.own", out)


def test_reports_that_need_arrived_rows_take_clean_tables_too(spark, small):
    out = _out()
    jobs.clean_tables(spark, small, out)
    source = cleaning.CleanTables(out, raw_folder=small)
    for report in (jobs.returns_by_supplier, jobs.product_margin, jobs.referential_integrity_report, jobs.approx_unit_cost_median):
        assert rows_of_spark(report(spark, source)) == rows_of_spark(report(spark, small))
    with pytest.raises(ValueError, match="raw_folder"):
        jobs.product_margin(spark, cleaning.CleanTables(out))
