"""Reports on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from supplyops import jobs
from supplyops.plans import cleaning, logistics, procurement, suppliers
from supplyops.sources.schemas import TABLE_ORDER
from tests.builders import po, product, raw, supplier


def test_missing_product_values_are_filled(spark):
    rows = [product(1, "10.00"), product(2, "20.00"), product(1, "999.00"),
            dict(product_id=3, product_name=" bolt m8x20 ", category_id=1, unit="pc", velocity=" FAST ")]
    got = {r.product_id: r for r in cleaning.clean_products(raw(spark, "products", rows)).collect()}
    assert len(got) == 3
    filled = got[3]
    assert (filled.unit_price, filled.reorder_point, filled.is_active) == (Decimal("15.000"), 100, 1)
    assert (filled.product_name, filled.unit, filled.velocity, filled.price_band) == ("Bolt M8X20", "PC", "fast", "Very Low")


def test_order_totals_fill_costs_and_quantities(spark):
    lines = [dict(poi_id=1, po_id=1, product_id=1, quantity_ordered=2, unit_cost=Decimal("1.50")),
             dict(poi_id=2, po_id=1, product_id=2, unit_cost=Decimal("2.00")),
             dict(poi_id=3, po_id=2, product_id=3, quantity_ordered=3)]
    items = cleaning.clean_purchase_order_items(raw(spark, "purchase_order_items", lines))
    assert {r.po_id: r.total_amount for r in procurement.order_totals_from_lines(items).collect()} == {
        1: Decimal("5.00"), 2: Decimal("5.25")}
    orders = cleaning.clean_purchase_orders(raw(spark, "purchase_orders", [po(1, amount="5.00"), po(2, amount="5.00"), po(3)]))
    got = {r.po_id: (r.lines_amount, r.line_count, r.difference) for r in procurement.po_total_mismatches(orders, items).collect()}
    assert got == {2: (Decimal("5.25"), 1, Decimal("-0.25")), 3: (None, 0, None)}


def test_performance_scores_best_first(spark):
    orders = cleaning.clean_purchase_orders(raw(spark, "purchase_orders", [
        *(po(i, supplier=1, delayed=int(i == 1)) for i in range(1, 5)), po(5, supplier=2)]))
    known = cleaning.clean_suppliers(raw(spark, "suppliers", [supplier(1, "Late"), supplier(2, "Prompt"), supplier(3, "Unused")]))
    got = [(r.supplier_name, float(r.delay_pct), float(r.performance_score)) for r in suppliers.supplier_performance_score(known, orders).collect()]
    # Ten days of lead cost 0.5 * (10 - 7) points, a quarter of late orders 1.5 * 25.
    assert got == [("Prompt", 0.0, 98.5), ("Late", 25.0, 61.0)]


def test_carriers_with_equal_delay_share_a_rank(spark):
    late = {"North Freight": [1, 0], "Quick Vans": [1, 1, 0, 0], "Sea Line": [0], "Old Carts": [1]}
    rows = [(name, flag) for name, flags in late.items() for flag in flags]
    shipments = cleaning.clean_shipments(raw(spark, "shipments", [
        dict(shipment_id=i, order_id=i, shipment_partner=f" {name}", is_delayed=flag) for i, (name, flag) in enumerate(rows)]))
    got = {r.shipment_partner: (float(r.delay_pct), r.delay_rank) for r in logistics.partner_delay_rank(shipments).collect()}
    assert got == {"Old Carts": (100.0, 1), "North Freight": (50.0, 2), "Quick Vans": (50.0, 2), "Sea Line": (0.0, 3)}


def test_repeats_that_differ_are_counted_and_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="repeats-")
    orders = [po(1, status="Pending"), po(1, status="Delivered"), po(1, status="pending"), po(2), po(2), po(None), po(None, amount=None)]
    for table in TABLE_ORDER:
        rows = orders if table == "purchase_orders" else []
        raw(spark, table, rows).coalesce(1).write.parquet(os.path.join(folder, table))
    got = {(r.table_name, r.column_name): (r.repeats, r.changed) for r in jobs.conflicting_repeats(spark, folder, folder + "/out").collect()}
    assert got["purchase_orders", "status"] == (4, 2)
    assert got["purchase_orders", "total_amount"] == (4, 1)
    assert got["purchase_orders", "warehouse_id"] == (4, 0) and got["suppliers", "region"] == (0, 0)
    assert ("purchase_orders", "po_id") not in got
    aside = spark.table("supplyops.conflicts_purchase_orders").select("row.status", "kept.status").collect()
    assert sorted(map(tuple, aside)) == [("Delivered", "Delivered"), ("Delivered", "Pending"), ("pending", "Pending")]
