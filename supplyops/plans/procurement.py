"""Procurement reports over clean purchase orders: spend by year, month and payment
term, the largest orders, the running total, and order totals rebuilt from lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import money_in, sql_money_in
from supplyops.operators.sums import row_count
from supplyops.plans.cleaning import with_clean_sql

CRORE = 7  # amounts in crores are rupees / 10^7


def _spend_by(po: DataFrame, key: str) -> DataFrame:
    return po.groupBy(key).agg(row_count(po).alias("orders"), F.sum("total_amount").alias("_spend"))


def procurement_by_year(po: DataFrame) -> DataFrame:
    """Order count and spend in crores per order year, every status included; year ascending."""
    g = _spend_by(po, "order_year")
    return g.select("order_year", F.col("orders").alias("total_orders"),
                    money_in("_spend", CRORE).alias("total_cost_cr")).orderBy("order_year")


PROCUREMENT_BY_YEAR_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT order_year, count(*) AS total_orders, {sql_money_in('sum(total_amount)', CRORE)} AS total_cost_cr
FROM clean_purchase_orders GROUP BY order_year""")


def procurement_by_month(po: DataFrame) -> DataFrame:
    """Order count and spend in crores per order month; month ascending."""
    g = _spend_by(po, "order_month")
    return g.select("order_month", "orders", money_in("_spend", CRORE).alias("cost_cr")).orderBy("order_month")


PROCUREMENT_BY_MONTH_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT order_month, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS cost_cr
FROM clean_purchase_orders GROUP BY order_month""")


def top_purchase_orders(po: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest orders by unrounded amount (NULL last, smaller id first on ties)."""
    top = po.orderBy(F.col("total_amount").desc_nulls_last(), F.col("po_id").asc()).limit(n)
    return top.select("po_id", "supplier_id", "order_date",
                      money_in("total_amount", CRORE).alias("cost_cr"), "status")


TOP_PURCHASE_ORDERS_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT po_id, supplier_id, order_date, {sql_money_in('total_amount', CRORE)} AS cost_cr, status
FROM clean_purchase_orders ORDER BY total_amount DESC NULLS LAST, po_id LIMIT 10""")


def procurement_by_terms(po: DataFrame) -> DataFrame:
    """Order count and spend per payment term as spelled after cleaning; spend descending."""
    g = _spend_by(po, "payment_terms")
    return (g.select("payment_terms", "orders", money_in("_spend", CRORE).alias("total_cost_cr"), "_spend")
            .orderBy(F.col("_spend").desc_nulls_last(), "payment_terms").drop("_spend"))


PROCUREMENT_BY_TERMS_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT payment_terms, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS total_cost_cr
FROM clean_purchase_orders GROUP BY payment_terms""")


def procurement_running_total(po: DataFrame) -> DataFrame:
    """Monthly spend and the cumulative spend up to each month, both rounded after summing.

    The window runs over one row per month, a table bounded by the calendar.
    """
    g = po.groupBy("order_month").agg(F.sum("total_amount").alias("_spend"))
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (g.select("order_month", money_in("_spend", CRORE).alias("monthly_cost_cr"),
                     money_in(F.sum("_spend").over(upto), CRORE).alias("running_total_cr"))
            .orderBy("order_month"))


PROCUREMENT_RUNNING_TOTAL_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT order_month, {sql_money_in('s', CRORE)} AS monthly_cost_cr,
       {sql_money_in('sum(s) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', CRORE)}
         AS running_total_cr
FROM (SELECT order_month, sum(total_amount) AS s FROM clean_purchase_orders GROUP BY order_month)""")


def _order_lines(poi: DataFrame) -> DataFrame:
    line = F.round((F.col("unit_cost") * F.col("quantity_ordered")).cast("decimal(38,3)"), 2)
    return poi.groupBy("po_id").agg(F.sum(line).cast("decimal(38,2)").alias("total_amount"), F.count(F.lit(1)).alias("line_count"))


def order_totals_from_lines(poi: DataFrame) -> DataFrame:
    """Order totals as the sum of quantity × unit cost per line, each line rounded to 2 places."""
    return _order_lines(poi).drop("line_count")


ORDER_TOTALS_FROM_LINES_SQL = with_clean_sql(["purchase_order_items"], """
SELECT po_id, CAST(sum(round(CAST(unit_cost * quantity_ordered AS DECIMAL(38,3)), 2)) AS DECIMAL(38,2))
  AS total_amount FROM clean_purchase_order_items GROUP BY po_id""")


def po_total_mismatches(po: DataFrame, poi: DataFrame) -> DataFrame:
    """Orders whose stored total is missing, has no lines, or differs from the sum of its lines."""
    j = po.select("po_id", F.col("total_amount").alias("header_amount")).join(_order_lines(poi), "po_id", "left")
    out = j.select(
        "po_id", "header_amount",
        F.col("total_amount").alias("lines_amount"),
        F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"),
        (F.col("header_amount") - F.col("total_amount")).cast("decimal(38,2)").alias("difference"),
    )
    return out.where(F.col("header_amount").isNull() | F.col("lines_amount").isNull()
                     | (F.col("header_amount") != F.col("lines_amount")))


PO_TOTAL_MISMATCHES_SQL = with_clean_sql(["purchase_orders", "purchase_order_items"], """
, lines AS (SELECT po_id, CAST(sum(round(CAST(unit_cost * quantity_ordered AS DECIMAL(38,3)), 2)) AS DECIMAL(38,2))
            AS total, count(*) AS n FROM clean_purchase_order_items GROUP BY po_id)
SELECT p.po_id, p.total_amount AS header_amount, l.total AS lines_amount, coalesce(l.n, 0) AS line_count,
       CAST(p.total_amount - l.total AS DECIMAL(38,2)) AS difference
FROM clean_purchase_orders p LEFT JOIN lines l ON p.po_id = l.po_id
WHERE p.total_amount IS NULL OR l.total IS NULL OR p.total_amount <> l.total""")


def purchase_orders_as_of(po: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Delivery status as it stood on ``as_of``: delivered only if the delivery date had passed."""
    day = F.lit(as_of).cast("date")
    arrived = F.col("actual_delivery_date").isNotNull() & (F.col("actual_delivery_date") <= day)
    return po.select(
        "po_id", "order_date", "expected_delivery_date",
        F.when(arrived, F.col("actual_delivery_date")).alias("actual_delivery_date"),
        F.when(arrived, F.lit("Delivered")).otherwise(F.lit("Pending")).alias("status"),
    )


PURCHASE_ORDERS_AS_OF_SQL = with_clean_sql(["purchase_orders"], """
SELECT po_id, order_date, expected_delivery_date,
       CASE WHEN actual_delivery_date <= DATE '2024-12-31' THEN actual_delivery_date END AS actual_delivery_date,
       CASE WHEN actual_delivery_date <= DATE '2024-12-31' THEN 'Delivered' ELSE 'Pending' END AS status
FROM clean_purchase_orders""")
