"""Laws the reports obey, checked on the sf0.001 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.functions.numeric import money_in
from supplyops.plans import cleaning, procurement, sales
from supplyops.sources.schemas import RAW_SCHEMAS
from supplyops.sources.tables import read_raw
from tests.builders import D, po, raw
from tests.helpers import data_dir, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(request):
    return data_dir(request.param)


@pytest.mark.parametrize("table", ["warehouses", "customers", "sales_returns", "shipments", "inventory"])
def test_cleaning_twice_changes_nothing(spark, src, table):
    once = cleaning.clean_table(read_raw(spark, src, table), table)
    raw_cols = RAW_SCHEMAS[table].fieldNames()
    again = cleaning.clean_table(once.select(*raw_cols), table)
    assert rows_of_spark(again) == rows_of_spark(once)


def test_clean_categories_again_only_collapses_rows(spark, src):
    once = jobs.clean_categories(spark, src)
    again = cleaning.clean_categories(once)
    assert rows_of_spark(again) == rows_of_spark(once.distinct())


def test_running_totals_end_at_the_grand_total(spark, src):
    po = jobs.clean_purchase_orders(spark, src)
    last = procurement.procurement_running_total(po).orderBy(F.col("order_month").desc()).first()
    total = po.agg(money_in(F.sum("total_amount"), 7).alias("t")).first().t
    assert last.running_total_cr == total
    so = jobs.clean_sales_orders(spark, src)
    last = sales.revenue_running_total(so).orderBy(F.col("order_month").desc()).first()
    total = sales.delivered(so).agg(money_in(F.sum("total_amount"), 7).alias("t")).first().t
    assert last.cumulative_revenue_cr == total


def test_inventory_age_at_the_default_date_equals_the_stored_age(spark, src):
    inv = jobs.clean_inventory(spark, src).select("product_id", "warehouse_id", "inventory_age_days")
    aged = jobs.inventory_age(spark, src).select("product_id", "warehouse_id", "inventory_age_days")
    assert rows_of_spark(aged) == rows_of_spark(inv)


def test_stock_status_counts_add_up(spark, src):
    summary = jobs.stock_status_summary(spark, src).agg(F.sum("sku_count")).first()[0]
    assert summary == jobs.clean_inventory(spark, src).count()


def test_status_as_of_a_past_date(spark):
    orders = cleaning.clean_purchase_orders(raw(spark, "purchase_orders", [
        po(1, actual=D(2024, 1, 11)), po(2, actual=D(2024, 3, 1)), po(3, actual=None, status="pending"),
        po(4, order=D(2024, 5, 1), expected=D(2024, 5, 9), actual=D(2024, 5, 9))]))
    got = {r.po_id: (r.status, r.actual_delivery_date)
           for r in procurement.purchase_orders_as_of(orders, "2024-02-01").collect()}
    assert got == {1: ("Delivered", D(2024, 1, 11)), 2: ("Pending", None), 3: ("Pending", None),
                   4: ("Pending", None)}


def test_results_do_not_depend_on_partitioning(spark, src):
    so = jobs.clean_sales_orders(spark, src)
    cust = jobs.clean_customers(spark, src)
    a = sales.customer_quartiles(so, cust)
    b = sales.customer_quartiles(so.repartition(11), cust.repartition(3))
    assert rows_of_spark(a) == rows_of_spark(b)
