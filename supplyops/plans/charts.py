"""Datasets behind the ten dashboard charts.

Unlike the neighbouring reports these values are unrounded, rows with a NULL
group key are left out, and means divide by the non-null count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import clip, ratio_half_up, sql_ratio_half_up, unscaled
from supplyops.plans.cleaning import with_clean_sql
from supplyops.plans.inventory import stock_by_warehouse
from supplyops.plans.sales import SQL_DELIVERED, delivered

# Colour levels.
UTIL_RED_ABOVE, UTIL_AMBER_ABOVE = 90, 75
REGION_RED_FROM, REGION_AMBER_FROM = 22, 16


def _crores(c) -> F.Column:
    """Exact decimal money / 10^7 as a double, unrounded."""
    cents = F.coalesce(c, F.lit(0).cast("decimal(18,2)")).cast("decimal(28,2)")
    return (cents * F.lit(Decimal("0.0000001")).cast("decimal(8,7)")).cast("double")


def _sql_crores(expr: str) -> str:
    return f"CAST(CAST(coalesce({expr}, 0) AS DECIMAL(28,2)) * CAST(0.0000001 AS DECIMAL(8,7)) AS DOUBLE)"


def _mean_pct(flag: str) -> F.Column:
    return (F.sum(flag) * 100).cast("double") / F.count(flag)


SQL_MEAN_PCT = "CAST(sum(is_delayed) * 100 AS DOUBLE) / count(is_delayed)"


def chart_monthly_procurement(po: DataFrame) -> DataFrame:
    """Unrounded purchase spend in crores per order month (missing amounts skipped)."""
    g = po.groupBy("order_month").agg(F.sum("total_amount").alias("_s"))
    return g.select("order_month", _crores(F.col("_s")).alias("cost_cr")).orderBy("order_month")


CHART_MONTHLY_PROCUREMENT_SQL = with_clean_sql(["purchase_orders"], f"""
SELECT order_month, {_sql_crores('sum(total_amount)')} AS cost_cr FROM clean_purchase_orders GROUP BY 1""")


def chart_delay_by_profile(po: DataFrame, sup: DataFrame) -> DataFrame:
    """Percentage of delayed purchase orders per known supplier profile, unrounded."""
    per = po.groupBy("supplier_id").agg(F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_n"))
    j = per.join(sup.where(F.col("profile").isNotNull()).select("supplier_id", "profile"), "supplier_id")
    g = j.groupBy("profile").agg(F.sum("_d").alias("_d"), F.sum("_n").alias("_n"))
    return g.select("profile", ((F.col("_d") * 100).cast("double") / F.col("_n")).alias("delay_pct"))


CHART_DELAY_BY_PROFILE_SQL = with_clean_sql(["purchase_orders", "suppliers"], f"""
SELECT profile, {SQL_MEAN_PCT} AS delay_pct FROM clean_purchase_orders JOIN clean_suppliers USING (supplier_id)
WHERE profile IS NOT NULL GROUP BY profile""")


def chart_warehouse_utilization(inv: DataFrame, wh: DataFrame) -> DataFrame:
    """Warehouse utilisation clipped to 0-100 with a red/amber/green level; lowest first."""
    j = stock_by_warehouse(inv).join(wh, "warehouse_id")
    cap = F.col("capacity_units")
    util = F.when(cap != 0, clip((F.col("total_stock") * 100).cast("double") / cap, 0.0, 100.0))
    level = F.when(F.col("util") > UTIL_RED_ABOVE, "red").when(F.col("util") > UTIL_AMBER_ABOVE, "amber") \
        .otherwise("green")
    return (j.select("warehouse_name", util.alias("util")).withColumn("level", level)
            .orderBy(F.col("util").asc_nulls_first()))


CHART_WAREHOUSE_UTILIZATION_SQL = with_clean_sql(["inventory", "warehouses"], """
SELECT warehouse_name, util, CASE WHEN util > 90 THEN 'red' WHEN util > 75 THEN 'amber' ELSE 'green' END AS level
FROM (SELECT warehouse_name, CASE WHEN capacity_units <> 0 THEN greatest(least(
        CAST(s * 100 AS DOUBLE) / capacity_units, 100.0), 0.0) END AS util
      FROM (SELECT warehouse_id, sum(quantity_on_hand) AS s FROM clean_inventory GROUP BY warehouse_id)
      JOIN clean_warehouses USING (warehouse_id))""")


def chart_category_spend(poi: DataFrame, prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Order-line spend per category name and its share; lines are summed per product first."""
    per = poi.groupBy("product_id").agg(F.sum("line_total").alias("_s"))
    j = per.join(prod.select("product_id", "category_id"), "product_id").join(cat, "category_id")
    g = j.groupBy("category_name").agg(F.sum("_s").alias("_s"))
    total = F.sum("_s").over(Window.partitionBy())
    return (g.select("category_name", F.col("_s").cast("double").alias("spend"),
                     ratio_half_up(unscaled(F.col("_s") * 100, 3), unscaled(total, 3), 1).alias("pct"), "_s")
            .orderBy(F.col("_s").desc()).drop("_s"))


CHART_CATEGORY_SPEND_SQL = with_clean_sql(["purchase_order_items", "products", "categories"], f"""
SELECT category_name, CAST(s AS DOUBLE) AS spend,
  {sql_ratio_half_up('CAST(s * 100 * 1000 AS HUGEINT)', 'CAST(sum(s) OVER () * 1000 AS HUGEINT)', 1)} AS pct
FROM (SELECT category_name, sum(line_total) AS s FROM clean_purchase_order_items
      JOIN clean_products USING (product_id) JOIN clean_categories USING (category_id) GROUP BY category_name)""")


def chart_stock_status(inv: DataFrame) -> DataFrame:
    """Number of stock rows per stock status; largest first."""
    return (inv.groupBy("stock_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "stock_status"))


CHART_STOCK_STATUS_SQL = with_clean_sql(["inventory"], """
SELECT stock_status, count(*) AS count FROM clean_inventory GROUP BY 1""")


def chart_region_delay(ship: DataFrame) -> DataFrame:
    """Delay percentage per known destination region with a red/amber/green level; highest first."""
    g = (ship.where(F.col("destination_region").isNotNull()).groupBy("destination_region")
         .agg(_mean_pct("is_delayed").alias("delay_pct")))
    level = (F.when(F.col("delay_pct") >= REGION_RED_FROM, "red")
             .when(F.col("delay_pct") >= REGION_AMBER_FROM, "amber").otherwise("green"))
    return g.withColumn("level", level).orderBy(F.col("delay_pct").desc(), "destination_region")


CHART_REGION_DELAY_SQL = with_clean_sql(["shipments"], f"""
SELECT destination_region, delay_pct,
  CASE WHEN delay_pct >= 22 THEN 'red' WHEN delay_pct >= 16 THEN 'amber' ELSE 'green' END AS level
FROM (SELECT destination_region, {SQL_MEAN_PCT} AS delay_pct FROM clean_shipments
      WHERE destination_region IS NOT NULL GROUP BY 1)""")


def chart_monthly_revenue(so: DataFrame) -> DataFrame:
    """Unrounded delivered revenue in crores per order month."""
    g = delivered(so).groupBy("order_month").agg(F.sum("total_amount").alias("_s"))
    return g.select("order_month", _crores(F.col("_s")).alias("revenue_cr")).orderBy("order_month")


CHART_MONTHLY_REVENUE_SQL = with_clean_sql(["sales_orders"], f"""
SELECT order_month, {_sql_crores('sum(total_amount)')} AS revenue_cr FROM {SQL_DELIVERED} GROUP BY 1""")


def chart_top_suppliers(po: DataFrame, sup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` supplier names with the largest unrounded spend, listed smallest first."""
    per = po.groupBy("supplier_id").agg(F.sum("total_amount").alias("_s"))
    j = per.join(sup.select("supplier_id", "supplier_name"), "supplier_id")
    g = j.groupBy("supplier_name").agg(F.coalesce(F.sum("_s"), F.lit(0).cast("decimal(18,2)")).alias("_s"))
    top = g.orderBy(F.col("_s").desc(), "supplier_name").limit(n)
    return (top.select("supplier_name", _crores(F.col("_s")).alias("spend_cr"), "_s")
            .orderBy(F.col("_s").asc(), F.col("supplier_name").desc()).drop("_s"))


CHART_TOP_SUPPLIERS_SQL = with_clean_sql(["purchase_orders", "suppliers"], f"""
SELECT supplier_name, {_sql_crores('s')} AS spend_cr FROM (
  SELECT supplier_name, coalesce(sum(total_amount), 0) AS s FROM clean_purchase_orders
  JOIN clean_suppliers USING (supplier_id) GROUP BY supplier_name ORDER BY s DESC, supplier_name LIMIT 10)""")


def chart_return_reasons(ret: DataFrame) -> DataFrame:
    """Number of returns per known return reason; largest first."""
    return (ret.where(F.col("return_reason").isNotNull()).groupBy("return_reason")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), "return_reason"))


CHART_RETURN_REASONS_SQL = with_clean_sql(["sales_returns"], """
SELECT return_reason, count(*) AS count FROM clean_sales_returns WHERE return_reason IS NOT NULL GROUP BY 1""")


def chart_delay_severity(ship: DataFrame) -> DataFrame:
    """Number of shipments per delay severity label; largest first."""
    return (ship.groupBy("delay_severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "delay_severity"))


CHART_DELAY_SEVERITY_SQL = with_clean_sql(["shipments"], """
SELECT delay_severity, count(*) AS count FROM clean_shipments GROUP BY 1""")
