"""Column expressions on small hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from supplyops.functions import features as ft
from supplyops.functions.numeric import half_even, money_in, ratio_half_up
from supplyops.functions.text import strip, strip_title, title_case


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_case_restarts_after_any_non_letter(spark):
    rows = [("\tit's 3m a&b\t",), ("HDPE Bags",), ("O-Rings",), (None,), ("",), ("  pcb board ",)]
    got = _one(spark, strip_title("s"), rows, "s string")
    assert got == ["It'S 3M A&B", "Hdpe Bags", "O-Rings", None, "", "Pcb Board"]


def test_strip_removes_unicode_space_only_at_the_ends(spark):
    got = _one(spark, strip("s"), [(" a b\t",), (" x ",)], "s string")
    assert got == ["a b", "x"]
    assert _one(spark, title_case("s"), [("mcdonald's",)], "s string") == ["Mcdonald'S"]


def test_ratio_half_up_is_exact_and_away_from_zero(spark):
    rows = [(23 * 100, 80), (1, 8), (-1, 8), (5, 0), (None, 3), (2875, 100)]
    got = _one(spark, ratio_half_up("a", "b", 1), rows, "a long, b long")
    assert got == [28.8, 0.1, -0.1, None, None, 28.8]


def test_money_units(spark):
    rows = [(Decimal("12345678.50"),), (Decimal("-5000000.00"),), (None,)]
    got = _one(spark, money_in("m", 7), rows, "m decimal(18,2)")
    assert got == [1.23, -0.5, None]


def test_half_even_matches_numpy(spark):
    assert _one(spark, half_even("x"), [(28.5,), (29.5,), (-0.5,)], "x double") == [28.0, 30.0, -0.0]


def test_price_band_is_right_closed(spark):
    rows = [(Decimal("0"),), (Decimal("100"),), (Decimal("100.01"),), (Decimal("10000.01"),), (None,)]
    got = _one(spark, ft.price_band("p"), rows, "p decimal(19,3)")
    assert got == [None, "Very Low", "Low", "Very High", None]


def test_delay_features(spark):
    assert _one(spark, ft.delay_band("d"), [(0,), (3,), (15,), (16,)], "d int") == [
        "No Delay", "1–3 Days", "8–15 Days", "15+ Days"]
    assert _one(spark, ft.delay_severity("d"), [(0,), (3,), (7,), (8,), (None,)], "d int") == [
        "On Time", "Minor Delay", "Moderate Delay", "Severe Delay", "Severe Delay"]


def test_stock_features(spark):
    df = spark.createDataFrame([(444, 64), (56, 26), (78, 78), (38, 40), (130, 40), (253, 132), (500, 100)],
                               "q long, p long")
    usage = ft.avg_daily_usage("p")
    rows = df.select(ft.stock_status("q", "p"), usage, ft.days_of_stock_left("q", usage),
                     ft.reorder_flag("q", "p")).collect()
    assert [r[0] for r in rows] == ["Overstock", "Healthy", "Healthy", "Low Stock", "Healthy", "Healthy", "Healthy"]
    assert [r[2] for r in rows] == [208, 56, 30, 28, 98, 57, 150]
    assert [r[3] for r in rows] == [0, 0, 1, 1, 0, 0, 0]


def test_supplier_flags(spark):
    df = spark.createDataFrame([("poor", 0.426, 0.117), ("reliable", 0.30, 0.10), ("other", 0.1, 0.2)],
                               "p string, d double, r double")
    rows = df.select(ft.supplier_tier("p"), ft.high_risk_flag("d", "r")).collect()
    assert [tuple(r) for r in rows] == [("Tier 3", 1), ("Tier 1", 0), (None, 1)]


def test_po_lead_and_delay_for_an_undelivered_order(spark):
    df = spark.createDataFrame([("2024-01-01", "2024-01-11", None)], "o string, e string, a string").select(
        *[F.col(c).cast("date").alias(c) for c in "oea"])
    r = df.select(ft.lead_days("o", "e", "a"), ft.po_delay_days("e", "a"),
                  ft.delay_band(ft.po_delay_days("e", "a")), ft.shipment_delay_days("e", "a")).first()
    assert tuple(r) == (10, 0, "No Delay", None)


def test_column_operators(spark):
    from supplyops.functions.features import map_values
    from supplyops.operators.columns import add_calendar, fill_constants, normalize_text, parse_dates

    df = spark.createDataFrame([(None, " a-b ", "2024-03-05", "x"), (5, "\tC D", None, "y")],
                               "n long, t string, d string, k string")
    filled = fill_constants(df, {"n": 7})
    assert [r.n for r in filled.collect()] == [7, 5] and dict(filled.dtypes)["n"] == "bigint"
    assert [r.t for r in normalize_text(df, {"t": "title"}).collect()] == ["A-B", "C D"]
    assert [r[0] for r in df.select(map_values("k", {"x": "X"})).collect()] == ["X", None]
    dated = add_calendar(parse_dates(df, ["d"]), "d", "d")
    r = dated.first()
    assert (r.d_month, r.d_year, r.d_quarter) == ("2024-03", 2024, "Q1")
    bad = spark.createDataFrame([("2024-02-30",)], "d string")
    import pytest
    with pytest.raises(Exception):
        parse_dates(bad, ["d"]).collect()
