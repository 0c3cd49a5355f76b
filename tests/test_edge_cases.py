"""Boundary cases of the reports, on rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from supplyops.functions.numeric import money_in
from supplyops.plans import cleaning as c
from supplyops.plans import inventory, recommendations, returns, sales, scoring, suppliers
from tests.builders import D, customer, inventory as inv_row, po, product, raw, so, supplier, warehouse


def _clean(spark, table, rows):
    return c.clean_table(raw(spark, table, rows), table)


def test_delay_pct_rounds_half_up_on_the_exact_ratio(spark):
    sup = _clean(spark, "suppliers", [supplier(1)])
    orders = _clean(spark, "purchase_orders", [po(i, delayed=int(i < 23)) for i in range(80)])
    r = suppliers.supplier_delay_rates(sup, orders).first()
    assert (r.total_orders, r.delayed_orders, r.delay_pct) == (80, 23, 28.8)


def test_thirty_percent_is_red_but_not_high_delay(spark):
    sup = _clean(spark, "suppliers", [supplier(1)])
    orders = _clean(spark, "purchase_orders", [po(i, delayed=int(i < 3)) for i in range(10)])
    assert suppliers.high_delay_suppliers(sup, orders).count() == 0
    assert suppliers.supplier_risk_tiers(sup, orders).first().risk_flag == suppliers.RISK_RED


def test_zero_capacity_gives_null_utilisation_and_healthy(spark):
    wh = _clean(spark, "warehouses", [warehouse(1, capacity=0)])
    inv = _clean(spark, "inventory", [inv_row(1, 1, 1, 50)])
    r = inventory.warehouse_health(wh, inv).first()
    assert r.utilization_pct is None and r.warehouse_status == "Healthy"
    assert inventory.warehouse_utilization(inv, wh).first().utilization_pct is None


def test_abc_own_share(spark):
    prod = _clean(spark, "products", [product(1, "70.00"), product(2, "20.00"), product(3, "10.00")])
    inv = _clean(spark, "inventory", [inv_row(i, i, 1, 1) for i in (1, 2, 3)])
    got = {r.product_name: (r.pct_of_total, r.abc_class) for r in inventory.abc_classification(inv, prod).collect()}
    assert got == {"Part 1": (70.0, "A"), "Part 2": (20.0, "B"), "Part 3": (10.0, "C")}
    cum = {r.product_id: (r.cumulative_pct, r.abc_class)
           for r in inventory.abc_classification_cumulative(inv, prod).collect()}
    assert cum == {1: (70.0, "A"), 2: (90.0, "B"), 3: (100.0, "C")}


def test_return_rate_counts_an_order_once_per_return(spark):
    orders = _clean(spark, "sales_orders", [so(1), so(2), so(3, status="cancelled")])
    rets = _clean(spark, "sales_returns", [
        dict(return_id=1, order_id=1, product_id=1, return_date=D(2024, 2, 1), quantity_returned=1,
             refund_amount=Decimal("1.00"), status="Processed"),
        dict(return_id=2, order_id=1, product_id=1, return_date=D(2024, 2, 2), quantity_returned=1,
             refund_amount=Decimal("1.00"), status="Processed"),
        dict(return_id=3, order_id=3, product_id=1, return_date=D(2024, 2, 2), quantity_returned=1,
             refund_amount=None, status="pending")])
    r = returns.return_rate(orders, rets).first()
    assert (r.total_returns, r.total_orders, r.return_rate_pct) == (2, 3, 66.67)
    card = recommendations.rule_return_rate(orders, rets).first()
    assert card.finding == "Overall return rate is 150.0% (threshold: 5%)"


def test_growth_uses_the_previous_month_with_data(spark):
    orders = _clean(spark, "sales_orders", [so(1, amount="100.00", order=D(2024, 1, 3)),
                                             so(2, amount="150.00", order=D(2024, 3, 3))])
    rows = sales.revenue_mom_growth(orders).collect()
    assert [r.mom_growth_pct for r in rows] == [None, 50.0]


def test_fan_out_closed_form_equals_the_literal_join(spark):
    wh = _clean(spark, "warehouses", [warehouse(1), warehouse(2), warehouse(3)])
    orders = _clean(spark, "purchase_orders", [po(1, amount="10000000.00"), po(2, amount="10000000.00"),
                                               po(3, amount="5.00", warehouse=3)])
    sales_rows = _clean(spark, "sales_orders", [so(i, amount="10000000.00") for i in (1, 2, 3)]
                        + [so(4, amount="7.00", warehouse=2)])
    got = {r.warehouse_name: (r.procurement_cr, r.sales_cr)
           for r in sales.warehouse_procurement_vs_sales(wh, orders, sales_rows).collect()}
    literal = (wh.join(orders.select("warehouse_id", F.col("total_amount").alias("p")), "warehouse_id", "left")
               .join(sales_rows.select("warehouse_id", F.col("total_amount").alias("s")), "warehouse_id", "left")
               .groupBy("warehouse_name")
               .agg(money_in(F.sum("p"), 7).alias("p"), money_in(F.sum("s"), 7).alias("s")))
    assert got == {r.warehouse_name: (r.p, r.s) for r in literal.collect()}
    assert got["WH-1"] == (6.0, 6.0)
    totals = {r.warehouse_name: (r.procurement_cr, r.sales_cr)
              for r in sales.warehouse_procurement_vs_sales_totals(wh, orders, sales_rows).collect()}
    assert totals["WH-1"] == (2.0, 3.0)
    assert got["WH-2"] == (None, 0.0) and got["WH-3"] == (0.0, None)


def test_vendor_scores_skip_unknown_profiles_and_suppliers_without_orders(spark):
    sup = _clean(spark, "suppliers", [supplier(1), supplier(2, profile="unknown"), supplier(3)])
    orders = _clean(spark, "purchase_orders", [po(1, supplier=1), po(2, supplier=2)])
    ids = [r.supplier_id for r in scoring.vendor_risk_scores(sup, orders).collect()]
    assert ids == [1]


def test_vendor_score_formula(spark):
    sup = _clean(spark, "suppliers", [supplier(1, return_rate=0.142)])
    lead_days = [39] * 77 + [40, 40]  # mean 39.025 over 79 orders, 40 late
    orders = _clean(spark, "purchase_orders", [
        po(i, delayed=int(i < 40), order=D(2024, 1, 1), actual=D(2024, 2, 9) if d == 39 else D(2024, 2, 10))
        for i, d in enumerate(lead_days)])
    r = scoring.vendor_risk_scores(sup, orders).first()
    assert (r.lead_score, r.risk_score, r.risk_category) == (100.0, 49.58, "Medium Risk")


def test_risk_category_boundaries(spark):
    df = spark.createDataFrame([(30.0,), (60.0,), (60.01,)], "s double")
    rows = df.select(scoring.risk_category("s"), scoring.recommended_action("s")).collect()
    assert [tuple(r) for r in rows] == [("Low Risk", scoring.ACTION_MONITOR), ("Medium Risk", scoring.ACTION_REVIEW),
                                        ("High Risk", scoring.ACTION_REVIEW)]


def test_reorder_prediction_examples(spark):
    prod = _clean(spark, "products", [product(1, point=151), product(2, point=62), product(3, point=35),
                                      product(4, point=175)])
    wh = _clean(spark, "warehouses", [warehouse(1)])
    inv = _clean(spark, "inventory", [inv_row(1, 1, 1, 0, 151), inv_row(2, 2, 1, 12, 62), inv_row(3, 3, 1, 24, 35),
                                      inv_row(4, 4, 1, 129, 175), inv_row(5, 99, 1, 5, 10)])
    # 1000 orders with a mean lead of 21.105 days.
    orders = _clean(spark, "purchase_orders", [
        po(i, order=D(2024, 1, 1), actual=D(2024, 1, 22) if i >= 105 else D(2024, 1, 23)) for i in range(1000)])
    got = {r.product_id: (r.reorder_predicted, r.urgency, r.suggested_order_qty)
           for r in scoring.reorder_predictions(inv, prod, wh, orders).collect()}
    assert got == {1: (1, scoring.URGENCY_CRITICAL, 302), 2: (1, scoring.URGENCY_HIGH, 124),
                   3: (1, "Low", 70), 4: (0, "Low", 0)}


def test_no_cards_keeps_five_columns(spark):
    sup = _clean(spark, "suppliers", [supplier(1)])
    orders = _clean(spark, "purchase_orders", [po(1)])
    prod = _clean(spark, "products", [product(1)])
    wh = _clean(spark, "warehouses", [warehouse(1, capacity=1000)])
    inv = _clean(spark, "inventory", [inv_row(1, 1, 1, 50)])
    ship = _clean(spark, "shipments", [dict(shipment_id=1, order_id=1, warehouse_id=1, shipment_partner="Carrier",
                                            ship_date=D(2024, 1, 6), expected_delivery_date=D(2024, 1, 9),
                                            actual_delivery_date=D(2024, 1, 9), is_delayed=0, transit_days=3,
                                            destination_region="north", shipment_status="Delivered",
                                            vehicle_type="van")])
    sales_rows = _clean(spark, "sales_orders", [so(1)])
    rets = _clean(spark, "sales_returns", [])
    scores = scoring.vendor_risk_scores(sup, orders)
    preds = scoring.reorder_predictions(inv, prod, wh, orders)
    cards = recommendations.recommendations(scores, preds, inv, wh, ship, sales_rows, rets)
    assert cards.columns == ["priority", "area", "finding", "action", "impact"]
    assert cards.count() == 0


def test_all_five_cards_fire_in_rule_order(spark):
    sup = _clean(spark, "suppliers", [supplier(1, return_rate=1.0)])
    orders = _clean(spark, "purchase_orders", [po(1, delayed=1, actual=D(2024, 3, 1))])
    prod = _clean(spark, "products", [product(1)])
    wh = _clean(spark, "warehouses", [warehouse(2, capacity=10, name="Beta"), warehouse(1, capacity=10, name="Alpha")])
    inv = _clean(spark, "inventory", [inv_row(1, 1, 1, 0), inv_row(2, 2, 1, 100), inv_row(3, 1, 2, 95)])
    ship = _clean(spark, "shipments", [dict(shipment_id=i, order_id=i, warehouse_id=1, shipment_partner="Carrier",
                                            ship_date=D(2024, 1, 6), expected_delivery_date=D(2024, 1, 9),
                                            actual_delivery_date=D(2024, 1, 9), is_delayed=1, transit_days=3,
                                            destination_region=r, shipment_status="Delivered", vehicle_type="van")
                                       for i, r in enumerate(["south", "east", None])])
    sales_rows = _clean(spark, "sales_orders", [so(1), so(2)])
    rets = _clean(spark, "sales_returns", [dict(return_id=1, order_id=1, product_id=1, return_date=D(2024, 2, 1),
                                                quantity_returned=1, refund_amount=Decimal("1.00"),
                                                status="Processed")])
    scores = scoring.vendor_risk_scores(sup, orders)
    preds = scoring.reorder_predictions(inv, prod, wh, orders)
    cards = recommendations.recommendations(scores, preds, inv, wh, ship, sales_rows, rets).collect()
    assert [c.area for c in cards] == ["Supplier Management", "Inventory Management", "Warehouse Operations",
                                       "Logistics", "Quality Control"]
    assert cards[2].finding == "2 warehouses above 90% capacity: Alpha, Beta"
    assert cards[3].finding == "Regions ['East', 'South'] have delay rate > 20%"
    assert cards[4].finding == "Overall return rate is 50.0% (threshold: 5%)"
    assert all(c.action and c.impact for c in cards)


def test_customer_quartile_sizes(spark):
    cust = _clean(spark, "customers", [customer(i) for i in range(6)])
    orders = _clean(spark, "sales_orders", [so(i, customer=i, amount=f"{100 + i}.00") for i in range(6)])
    got = sales.customer_quartiles(orders, cust).collect()
    assert [r.customer_quartile for r in got] == [1, 1, 2, 2, 3, 4]
    assert [r.customer_name for r in got][0] == "Customer 5"


def test_audit_is_taken_while_a_table_is_written(spark, monkeypatch, tmp_path):
    """Tables without a median are not held in memory or on disk to be counted, and an empty one has an audit too."""
    customers = spark.createDataFrame([(1, None), (1, "b"), (2, "c")], "customer_id int, customer_name string")
    empty = spark.createDataFrame([], c.RAW_SCHEMAS["warehouses"])
    schema = c.RAW_SCHEMAS["customers"]
    full = customers.coalesce(1).select(*[(F.col(f.name) if f.name in customers.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    full.write.parquet(f"{tmp_path}/raw/customers")
    empty.write.parquet(f"{tmp_path}/raw/warehouses")

    def held(*_):
        raise AssertionError("the kept rows were held")
    monkeypatch.setattr(type(customers), "persist", held)
    report = c.clean_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/clean", tables=("customers", "warehouses"))
    missing = 2 * (len(schema) - 2) + 1
    assert [tuple(r) for r in report.collect()] == [("customers", 3, 2, missing, 1), ("warehouses", 0, 0, 0, 0)]
