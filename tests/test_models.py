"""Learned models: held-out accuracy and a hand-checked forecast."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.plans import models
from supplyops.plans import cleaning as c
from tests.builders import D, inventory as inv_row, po, raw, so
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def mid():
    return data_dir("sf0.01")


def test_po_delay_classifier_beats_chance_on_held_out_orders(spark, mid):
    scored = jobs.po_delay_classifier(spark, mid)
    assert scored.count() == jobs.clean_purchase_orders(spark, mid).count()
    held = scored.where("in_holdout").count()
    assert 0.1 < held / scored.count() < 0.3
    assert models.heldout_auc(scored) > 0.65
    again = jobs.po_delay_classifier(spark, mid)
    assert sorted(r.po_id for r in again.where("in_holdout").collect()) == sorted(
        r.po_id for r in scored.where("in_holdout").collect())


def test_shipment_delay_classifier_beats_chance(spark, mid):
    scored = jobs.shipment_delay_classifier(spark, mid)
    assert models.heldout_auc(scored) > 0.58
    probs = scored.agg(F.min("delay_probability"), F.max("delay_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_forecast_weights_recent_months(spark):
    inv = c.clean_inventory(raw(spark, "inventory", [inv_row(1, 1, 1, 300, 30), inv_row(2, 2, 1, 10, 30)]))
    orders = c.clean_sales_orders(raw(spark, "sales_orders", [
        dict(so(1, product=1, order=D(2024, 6, 30)), quantity=61),
        dict(so(2, product=1, order=D(2024, 5, 15)), quantity=30),
        dict(so(3, product=1, order=D(2024, 6, 1), status="cancelled"), quantity=999)]))
    got = {r.product_id: r for r in models.sku_demand_forecast(orders, inv, months=2, half_life_months=1.0,
                                                               as_of=dt.date(2024, 6, 30)).collect()}
    weight_days = (1 + 0.5) * 30.4375
    assert got[1].forecast_daily_demand == pytest.approx((61 * 1 + 30 * 0.5) / weight_days)
    assert got[1].days_of_stock_forecast == pytest.approx(300 / got[1].forecast_daily_demand)
    assert got[2].forecast_daily_demand == 0.0 and got[2].days_of_stock_forecast is None
    assert got[1].assumed_daily_usage == 1.0


def test_forecast_beats_the_assumed_usage_on_held_out_days(spark, mid):
    tables = c.load_clean(spark, mid, "sales_orders", "inventory")
    so_df, inv = tables["sales_orders"], tables["inventory"]
    r = models.demand_backtest(so_df, inv).first()
    assert r.stock_rows > 0
    assert r.forecast_mae < r.assumed_mae


def test_stock_cover_lists_rows_that_run_out_within_the_lead_time(spark):
    inv = c.clean_inventory(raw(spark, "inventory", [inv_row(1, 1, 1, 10, 30), inv_row(2, 2, 1, 1000, 30),
                                                     inv_row(3, 3, 1, 5, 30)]))
    orders = c.clean_sales_orders(raw(spark, "sales_orders", [
        dict(so(1, product=1, order=D(2024, 6, 30)), quantity=61),
        dict(so(2, product=2, order=D(2024, 6, 30)), quantity=61)]))
    # Ten made-up purchase orders with a 20-day lead time.
    pos = c.clean_purchase_orders(raw(spark, "purchase_orders", [
        po(i, order=D(2024, 1, 1), expected=D(2024, 1, 21), actual=D(2024, 1, 21)) for i in range(10)]))
    got = models.stock_cover_vs_demand(orders, inv, pos, months=2, half_life_months=1.0).collect()
    rate = 61 / ((1 + 0.5) * 30.4375)
    assert [r.product_id for r in got] == [1]
    r = got[0]
    assert r.mean_lead_days == 20.0 and r.days_of_stock_forecast == pytest.approx(10 / rate)
    assert r.shortfall_units == math.ceil(rate * 20 - 10)


def test_supplier_history_knows_earlier_days_only(spark):
    orders = c.clean_purchase_orders(raw(spark, "purchase_orders", [
        po(1, delayed=1, order=D(2024, 1, 1)), po(2, delayed=0, order=D(2024, 1, 1)), po(3, delayed=1, order=D(2024, 2, 1)),
        po(4, delayed=0, order=D(2024, 3, 1)), po(5, supplier=2, delayed=1, order=D(2024, 3, 1))]))
    got = {(r.supplier_id, r.order_date): (r.earlier_orders, r.earlier_delays) for r in models.supplier_history(orders).collect()}
    assert got == {(1, D(2024, 1, 1)): (0, 0), (1, D(2024, 2, 1)): (2, 1), (1, D(2024, 3, 1)): (3, 2), (2, D(2024, 3, 1)): (0, 0)}


def test_the_latest_orders_are_held_out(spark, mid):
    days = jobs.po_delay_classifier(spark, mid).groupBy("in_holdout").agg(F.min("order_date").alias("a"), F.max("order_date").alias("b"))
    days = {r.in_holdout: r for r in days.collect()}
    assert days[False].b < days[True].a
