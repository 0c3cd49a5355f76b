"""Hand-computed cases of purchasing, transfers and dashboard tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.plans import cleaning, facts, purchasing
from tests import builders as build
from tests.helpers import data_dir

D = dt.date


def clean(spark, table, rows):
    return cleaning.clean_table(build.raw(spark, table, rows), table)


def shipment(i, order, delayed=0, sent=D(2024, 1, 6), arrived=D(2024, 1, 9), warehouse=1):
    return dict(shipment_id=i, order_id=order, warehouse_id=warehouse, shipment_partner="Carrier", ship_date=sent, expected_delivery_date=D(2024, 1, 8),
                actual_delivery_date=arrived, is_delayed=delayed, transit_days=3, shipment_status="Delivered")


def returned(i, order, refund, day=D(2024, 2, 1)):
    return dict(return_id=i, order_id=order, product_id=1, return_date=day, quantity_returned=1, refund_amount=Decimal(refund), status="Processed")


def line(i, po, product=1, quantity=1, cost="10.00"):
    return dict(poi_id=i, po_id=po, product_id=product, quantity_ordered=quantity, unit_cost=None if cost is None else Decimal(cost), line_total=Decimal(0))


def test_order_facts(spark):
    orders = clean(spark, "sales_orders", [build.so(1, amount="100.00"), build.so(2, amount="5.00"), build.so(3, status="Cancelled")])
    sent = clean(spark, "shipments", [shipment(1, 1, 1), shipment(2, 1, 0, D(2024, 1, 7), D(2024, 1, 12)), shipment(3, 2), shipment(4, 2, arrived=None), shipment(5, 99)])
    back = clean(spark, "sales_returns", [returned(1, 1, "60.00"), returned(2, 1, "50.00"), returned(3, 99, "1.00")])
    got = {r.order_id: tuple(r)[8:] for r in facts.order_facts(orders, sent, back).collect()}
    assert got == {1: (2, 1, D(2024, 1, 6), D(2024, 1, 12), 7, 2, 110, -10), 2: (2, 0, D(2024, 1, 6), None, None, 0, 0, 5), 3: (0, 0, None, None, None, 0, 0, 100)}


def test_bucketed_tables_meet_without_a_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.order_facts(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="facts-"))
        again = facts.order_facts(*(spark.table(f"supplyops.{t}_by_order") for t in ("sales_orders", "shipments", "sales_returns")))
        plan = again._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    assert got.count() == jobs.clean_sales_orders(spark, data_dir("sf0.001")).count() == again.count()


def test_operations_overview(spark):
    po = clean(spark, "purchase_orders", [build.po(1), build.po(2, amount=None)])
    so = clean(spark, "sales_orders", [build.so(1, amount="7.00"), build.so(2, status="Cancelled", warehouse=2)])
    sent = clean(spark, "shipments", [shipment(1, 1, 1), shipment(2, 1)])
    back = clean(spark, "sales_returns", [returned(1, 1, "3.00"), returned(2, 1, "4.00"), returned(3, 2, "5.00"), returned(4, 99, "6.00")])
    warehouses = clean(spark, "warehouses", [build.warehouse(1)])
    got = {tuple(r) for r in facts.operations_overview(po, so, sent, back, warehouses).collect()}
    assert got == {(1, "WH-1", "2024-01", 2, 100, 1, 7, 2, 1, 0, 0), (1, "WH-1", "2024-02", 0, 0, 0, 0, 0, 0, 2, 7),
                   (2, None, "2024-02", 0, 0, 0, 0, 0, 0, 1, 5), (None, None, "2024-02", 0, 0, 0, 0, 0, 0, 1, 6)}


def test_purchase_proposals(spark):
    po = clean(spark, "purchase_orders", [build.po(1)])  # a lead time of 10 days
    inv = clean(spark, "inventory", [build.inventory(1, 1, 1, 0, 60), build.inventory(2, 2, 1, 5, 30), build.inventory(3, 3, 1, 0, 10), build.inventory(4, 1, 2, 900, 60)])
    products = clean(spark, "products", [build.product(1, "2.50"), build.product(2, "1.00"), build.product(3, "4.00")])
    warehouses = clean(spark, "warehouses", [build.warehouse(1), build.warehouse(2)])
    main = build.raw(spark, "product_suppliers", [dict(product_id=1, supplier_id=7), dict(product_id=2, supplier_id=7), dict(product_id=3)])
    lines = purchasing.proposal_lines(inv, products, warehouses, po, main)
    got = {tuple(r) for r in purchasing.purchase_proposals(lines, clean(spark, "suppliers", [build.supplier(7)])).collect()}
    assert got == {(7, "Supplier 7", 1, 2, 180, 360), (None, None, 1, 1, 20, 80)}


def test_inventory_position(spark):
    inv = clean(spark, "inventory", [build.inventory(1, 1, 1, 10, 50), build.inventory(2, 2, 1, 10, 50)])
    po = clean(spark, "purchase_orders", [build.po(1, expected=D(2024, 12, 1), actual=None), build.po(2, expected=D(2025, 1, 9), actual=D(2025, 1, 9)),
                                          build.po(3, actual=D(2024, 12, 31)), build.po(4, warehouse=2, actual=None)])
    lines = clean(spark, "purchase_order_items", [line(1, 1, quantity=30), line(2, 2, quantity=20), line(3, 3, quantity=70), line(4, 4, quantity=80)])
    got = {tuple(r) for r in purchasing.inventory_position(inv, po, lines).collect()}
    assert got == {(1, 1, 10, 50, 50, 30, D(2025, 1, 9), 0), (2, 1, 10, 50, 0, 0, None, 1)}


def test_backup_suppliers(spark):
    sup = clean(spark, "suppliers", [build.supplier(1), build.supplier(2), build.supplier(3), build.supplier(4) | {"is_active": 0}])
    po = clean(spark, "purchase_orders", [build.po(1, 1), build.po(2, 2, delayed=1), build.po(3, 3), build.po(4, 4), build.po(5, 3), build.po(6, 3, actual=None)])
    lines = clean(spark, "purchase_order_items", [line(k, k) for k in range(1, 7)] + [line(7, 3), line(8, 1, product=2)])
    main = build.raw(spark, "product_suppliers", [dict(product_id=1, supplier_id=1), dict(product_id=2, supplier_id=1), dict(product_id=3)])
    got = {r.product_id: (r.supplier_id, r.backup_supplier_id, r.backup_supplier_name, r.backup_orders) for r in purchasing.backup_suppliers(main, sup, po, lines).collect()}
    assert got == {1: (1, 3, "Supplier 3", 2), 2: (1, None, None, 0)}


def test_stock_transfers(spark):
    stock = {1: 60, 2: 54, 3: 2, 4: 5, 5: 0, 6: 0}  # reorder point 10: warehouses 1 and 2 spare 10 and 4, the others lack 8, 5, 10 and 10
    inv = clean(spark, "inventory", [build.inventory(w, 1, w, n, 10) for w, n in stock.items()] + [build.inventory(9, 2, 6, 95, 95)])
    warehouses = clean(spark, "warehouses", [build.warehouse(w) for w in (1, 2, 3, 4)] + [build.warehouse(5, capacity=0), build.warehouse(6, capacity=100)])
    assert {tuple(r) for r in purchasing.stock_transfers(inv, warehouses).collect()} == {(1, 1, 3, 8), (1, 1, 4, 2), (1, 2, 4, 3)}


def test_line_costs(spark):
    costs = ["90.00", "100.00", "110.00", "1000.00", None]
    lines = build.raw(spark, "purchase_order_items", [line(i, 1, cost=c) for i, c in enumerate(costs)] + [line(10, 1, 2, cost="1.00"), line(11, 1, 2, cost="99.00")])
    found = purchasing.line_costs(lines)
    assert {tuple(r) for r in purchasing.line_cost_check(found).collect()} == {(1, 4, 105, 1), (2, 2, 50, 0)}
    assert [(r.poi_id, r.median_cost) for r in purchasing.suspicious_lines(lines, found).collect()] == [(3, 105)]


@pytest.mark.parametrize("source", ["odd", "sf0.001"])
def test_csv_exchange_changes_nothing(spark, source):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.clean_csv_exchange(spark, data_dir(source), tempfile.mkdtemp(prefix="csv-")).collect()}
    for table, df in cleaning.load_clean(spark, data_dir(source), "suppliers", "products", "purchase_orders").items():
        for name, kind in df.dtypes:
            wanted = df.agg(F.count("*"), F.count_if(F.col(name).isNull()), F.sum(F.length(name)) if kind == "string" else F.lit(None)).first()
            assert got[table, name] == (kind, *wanted)
