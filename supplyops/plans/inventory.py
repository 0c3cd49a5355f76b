"""Stock reports over the clean inventory snapshot.

Stock value is quantity × the product's filled unit price, summed exactly in
decimals (thousandths of a rupee). ``*_lakhs`` columns divide by 10^6 as the
reports have always done, although a lakh is 10^5.
"""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.functions import features as ft
from supplyops.functions.numeric import (
    money_in,
    ratio_half_up,
    sql_money_in,
    sql_ratio_half_up,
    unscaled,
)
from supplyops.operators.ordering import BEFORE, GRAND, UPTO, running_totals
from supplyops.operators.sums import row_count
from supplyops.plans.cleaning import with_clean_sql

LAKH = 6  # "lakhs" columns are rupees / 10^6
VALUE = "decimal(38,3)"

# Warehouse status by unrounded utilisation (em dash U+2014).
WAREHOUSE_CRITICAL = "Critical — Overcrowded"
WAREHOUSE_WARNING = "Warning — High Utilization"
WAREHOUSE_HEALTHY = "Healthy"


def stock_status_summary(inv: DataFrame) -> DataFrame:
    """Stock rows per status; count descending."""
    return (inv.groupBy("stock_status").agg(row_count(inv).alias("sku_count"))
            .orderBy(F.col("sku_count").desc(), "stock_status"))


STOCK_STATUS_SUMMARY_SQL = with_clean_sql(["inventory"], """
SELECT stock_status, count(*) AS sku_count FROM clean_inventory GROUP BY stock_status""")


def _named(inv: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    return (inv.join(prod.select("product_id", "product_name", "velocity"), "product_id")
            .join(wh.select("warehouse_id", "warehouse_name"), "warehouse_id"))


def stockouts(inv: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """Matched stock rows with zero quantity; velocity descending as text (slow first)."""
    j = _named(inv.where(F.col("quantity_on_hand") == 0), prod, wh)
    return (j.select("product_name", "velocity", "warehouse_name", "quantity_on_hand", "reorder_point")
            .orderBy(F.col("velocity").desc()))


STOCKOUTS_SQL = with_clean_sql(["inventory", "products", "warehouses"], """
SELECT product_name, velocity, warehouse_name, quantity_on_hand, i.reorder_point
FROM clean_inventory i JOIN clean_products USING (product_id) JOIN clean_warehouses USING (warehouse_id)
WHERE quantity_on_hand = 0""")


def below_reorder_point(inv: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """Matched stock rows at or below their reorder point; fewest days of stock first."""
    j = _named(inv.where(F.col("reorder_flag") == 1), prod, wh)
    return (j.select("product_name", "velocity", "quantity_on_hand", "reorder_point", "days_of_stock_left",
                     "warehouse_name").orderBy("days_of_stock_left"))


BELOW_REORDER_POINT_SQL = with_clean_sql(["inventory", "products", "warehouses"], """
SELECT product_name, velocity, quantity_on_hand, i.reorder_point, days_of_stock_left, warehouse_name
FROM clean_inventory i JOIN clean_products USING (product_id) JOIN clean_warehouses USING (warehouse_id)
WHERE reorder_flag = 1""")


def stock_by_warehouse(inv: DataFrame) -> DataFrame:
    """One row per warehouse id: stock on hand, low-stock rows and stock rows."""
    return inv.groupBy("warehouse_id").agg(
        F.sum("quantity_on_hand").cast("long").alias("total_stock"),
        F.sum("reorder_flag").cast("long").alias("low_stock_skus"),
        row_count(inv).alias("total_skus"))


def utilization_pct(stock: str, capacity: str) -> F.Column:
    return ratio_half_up(F.col(stock) * 100, F.col(capacity), 1)


def warehouse_utilization(inv: DataFrame, wh: DataFrame) -> DataFrame:
    """Stock against capacity per warehouse holding stock, not capped; NULL for zero capacity."""
    j = stock_by_warehouse(inv).join(wh, "warehouse_id")
    return (j.select("warehouse_name", "region", "capacity_units", F.col("total_stock").alias("stock_on_hand"),
                     utilization_pct("total_stock", "capacity_units").alias("utilization_pct"))
            .orderBy(F.col("utilization_pct").desc_nulls_last()))


WAREHOUSE_UTILIZATION_SQL = with_clean_sql(["inventory", "warehouses"], f"""
SELECT warehouse_name, region, capacity_units, s AS stock_on_hand,
  {sql_ratio_half_up('s * 100', 'capacity_units', 1)} AS utilization_pct
FROM (SELECT warehouse_id, CAST(sum(quantity_on_hand) AS BIGINT) AS s FROM clean_inventory GROUP BY warehouse_id)
JOIN clean_warehouses USING (warehouse_id)""")


def stock_value(inv: DataFrame, prod: DataFrame) -> DataFrame:
    """Stock rows matched to products with ``_value`` = quantity × filled unit price (exact)."""
    return inv.join(prod.select("product_id", "unit_price", "category_id"), "product_id").withColumn(
        "_value", (F.col("quantity_on_hand") * F.col("unit_price")).cast(VALUE))


SQL_VALUE = "CAST(quantity_on_hand * unit_price AS DECIMAL(38,3))"


def inventory_value_by_warehouse(inv: DataFrame, prod: DataFrame, wh: DataFrame) -> DataFrame:
    """Stock value per warehouse in units of 10^6 rupees; value descending."""
    per_wh = stock_value(inv, prod).groupBy("warehouse_id").agg(F.sum("_value").alias("_v"))
    j = per_wh.join(wh.select("warehouse_id", "warehouse_name"), "warehouse_id")
    return (j.select("warehouse_name", money_in("_v", LAKH, scale=3).alias("inventory_value_lakhs"), "_v")
            .orderBy(F.col("_v").desc()).drop("_v"))


INVENTORY_VALUE_BY_WAREHOUSE_SQL = with_clean_sql(["inventory", "products", "warehouses"], f"""
SELECT warehouse_name, {sql_money_in('sum(' + SQL_VALUE + ')', LAKH, scale=3)} AS inventory_value_lakhs
FROM clean_inventory JOIN clean_products USING (product_id) JOIN clean_warehouses USING (warehouse_id)
GROUP BY warehouse_id, warehouse_name""")


def inventory_value_by_category(inv: DataFrame, prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Stock value per category name; a category id with two clean rows counts twice."""
    per_cat = stock_value(inv, prod).groupBy("category_id").agg(F.sum("_value").alias("_v"))
    j = per_cat.join(cat, "category_id").groupBy("category_name").agg(F.sum("_v").alias("_v"))
    return (j.select("category_name", money_in("_v", LAKH, scale=3).alias("value_lakhs"), "_v")
            .orderBy(F.col("_v").desc()).drop("_v"))


INVENTORY_VALUE_BY_CATEGORY_SQL = with_clean_sql(["inventory", "products", "categories"], f"""
SELECT category_name, {sql_money_in('sum(' + SQL_VALUE + ')', LAKH, scale=3)} AS value_lakhs
FROM clean_inventory JOIN clean_products USING (product_id) JOIN clean_categories USING (category_id)
GROUP BY category_name""")


def overstocked(inv: DataFrame, prod: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` overstocked rows with the highest rounded stock / reorder-point ratio."""
    j = inv.where(F.col("stock_status") == ft.OVERSTOCK).join(
        prod.select("product_id", "product_name", "velocity"), "product_id")
    j = j.withColumn("overstock_ratio", ratio_half_up("quantity_on_hand", "reorder_point", 1))
    return (j.orderBy(F.col("overstock_ratio").desc_nulls_last(), "inventory_id").limit(n)
            .select("product_name", "velocity", "quantity_on_hand", "reorder_point", "overstock_ratio"))


OVERSTOCKED_SQL = with_clean_sql(["inventory", "products"], f"""
SELECT product_name, velocity, quantity_on_hand, reorder_point, r AS overstock_ratio FROM (
  SELECT i.*, product_name, velocity, {sql_ratio_half_up('quantity_on_hand', 'i.reorder_point', 1)} AS r
  FROM clean_inventory i JOIN clean_products USING (product_id) WHERE stock_status = 'Overstock')
ORDER BY r DESC NULLS LAST, inventory_id LIMIT 15""")


def _product_values(inv: DataFrame, prod: DataFrame) -> DataFrame:
    per = stock_value(inv, prod).groupBy("product_id").agg(F.sum("_value").alias("_v"))
    return per.join(prod.select("product_id", "product_name"), "product_id")


def abc_classification(inv: DataFrame, prod: DataFrame) -> DataFrame:
    """Each product's own share of stock value: ≥ 70% 'A', ≥ 20% 'B', else 'C'.

    The class uses the product's own share, not a running share, so most
    products are 'C'; ``abc_classification_cumulative`` gives the conventional
    classes. The grand total is a one-row aggregate broadcast to every row.
    """
    per = _product_values(inv, prod)
    total = per.agg(F.sum("_v")).scalar()
    j = per.withColumn("_t", total)
    share100 = F.col("_v") * 100
    cls = (F.when(share100 >= F.col("_t") * 70, "A").when(share100 >= F.col("_t") * 20, "B").otherwise("C"))
    cls = F.when(F.col("_t") != 0, cls).otherwise("C")
    return (j.select("product_name", money_in("_v", LAKH, scale=3).alias("value_lakhs"),
                     ratio_half_up(unscaled(F.col("_v") * 100, 3), unscaled("_t", 3), 2).alias("pct_of_total"),
                     cls.alias("abc_class"), "_v", "product_id")
            .orderBy(F.col("_v").desc(), "product_id").drop("_v", "product_id"))


ABC_CLASSIFICATION_SQL = with_clean_sql(["inventory", "products"], f"""
, per AS (SELECT product_id, product_name, sum({SQL_VALUE}) AS v
          FROM clean_inventory JOIN clean_products USING (product_id) GROUP BY product_id, product_name)
, tot AS (SELECT sum(v) AS t FROM per)
SELECT product_name, {sql_money_in('v', LAKH, scale=3)} AS value_lakhs,
  {sql_ratio_half_up('CAST(v * 100 * 1000 AS HUGEINT)', 'CAST(t * 1000 AS HUGEINT)', 2)} AS pct_of_total,
  CASE WHEN t <> 0 AND v * 100 >= t * 70 THEN 'A' WHEN t <> 0 AND v * 100 >= t * 20 THEN 'B' ELSE 'C' END
    AS abc_class
FROM per, tot""")


def abc_classification_cumulative(inv: DataFrame, prod: DataFrame, a_cut: float = 70.0,
                                  b_cut: float = 90.0) -> DataFrame:
    """Conventional ABC classes by the share of value held by products ranked ahead.

    Products are ordered by value descending (then id); the running share is
    computed with distributed range buckets rather than a single-partition
    window, so it scales with the number of products.
    """
    per = _product_values(inv, prod)
    ranked = running_totals(per, [F.col("_v").desc(), F.col("product_id").asc()], weight=F.col("_v"))
    t, before, upto = F.col(GRAND), F.col(BEFORE), F.col(UPTO)
    cls = (F.when((t != 0) & (before * 100 < t * F.lit(Decimal(str(a_cut)))), "A")
           .when((t != 0) & (before * 100 < t * F.lit(Decimal(str(b_cut)))), "B").otherwise("C"))
    return (ranked.select("product_id", "product_name", money_in("_v", LAKH, scale=3).alias("value_lakhs"),
                          ratio_half_up(unscaled(upto * 100, 3), unscaled(t, 3), 2).alias("cumulative_pct"),
                          cls.alias("abc_class"), "_v")
            .orderBy(F.col("_v").desc(), "product_id").drop("_v"))


ABC_CLASSIFICATION_CUMULATIVE_SQL = with_clean_sql(["inventory", "products"], f"""
, per AS (SELECT product_id, product_name, sum({SQL_VALUE}) AS v
          FROM clean_inventory JOIN clean_products USING (product_id) GROUP BY product_id, product_name)
, run AS (SELECT *, sum(v) OVER (ORDER BY v DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS upto, sum(v) OVER () AS t FROM per)
SELECT product_id, product_name, {sql_money_in('v', LAKH, scale=3)} AS value_lakhs,
  {sql_ratio_half_up('CAST(upto * 100 * 1000 AS HUGEINT)', 'CAST(t * 1000 AS HUGEINT)', 2)} AS cumulative_pct,
  CASE WHEN t <> 0 AND (upto - v) * 100 < t * 70 THEN 'A' WHEN t <> 0 AND (upto - v) * 100 < t * 90 THEN 'B'
    ELSE 'C' END AS abc_class
FROM run""")


def warehouse_health(wh: DataFrame, inv: DataFrame) -> DataFrame:
    """Stock, low-stock rows, utilisation and a status from the unrounded ratio per warehouse."""
    j = stock_by_warehouse(inv).join(wh, "warehouse_id")
    stock, cap = F.col("total_stock"), F.col("capacity_units")
    status = (F.when((cap != 0) & (stock * 10 > cap * 9), WAREHOUSE_CRITICAL)
              .when((cap != 0) & (stock * 4 > cap * 3), WAREHOUSE_WARNING)
              .otherwise(WAREHOUSE_HEALTHY))
    return (j.select("warehouse_id", "warehouse_name", "region", "capacity_units", "total_stock",
                     "low_stock_skus", "total_skus",
                     utilization_pct("total_stock", "capacity_units").alias("utilization_pct"),
                     status.alias("warehouse_status"))
            .orderBy(F.col("utilization_pct").desc_nulls_last()))


WAREHOUSE_HEALTH_SQL = with_clean_sql(["inventory", "warehouses"], f"""
SELECT warehouse_id, warehouse_name, region, capacity_units, total_stock, low_stock_skus, total_skus,
  {sql_ratio_half_up('total_stock * 100', 'capacity_units', 1)} AS utilization_pct,
  CASE WHEN capacity_units <> 0 AND total_stock * 10 > capacity_units * 9 THEN '{WAREHOUSE_CRITICAL}'
       WHEN capacity_units <> 0 AND total_stock * 4 > capacity_units * 3 THEN '{WAREHOUSE_WARNING}'
       ELSE 'Healthy' END AS warehouse_status
FROM (SELECT warehouse_id, CAST(sum(quantity_on_hand) AS BIGINT) AS total_stock,
        CAST(sum(reorder_flag) AS BIGINT) AS low_stock_skus, count(*) AS total_skus
      FROM clean_inventory GROUP BY warehouse_id) JOIN clean_warehouses USING (warehouse_id)""")


def inventory_age(inv: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Days from each row's last update to the reporting date ``as_of``."""
    return inv.select("product_id", "warehouse_id", "last_updated",
                      F.datediff(F.lit(as_of).cast("date"), F.col("last_updated")).cast("int")
                      .alias("inventory_age_days"))


INVENTORY_AGE_SQL = with_clean_sql(["inventory"], """
SELECT product_id, warehouse_id, last_updated, CAST(DATE '2024-12-31' - last_updated AS INTEGER)
  AS inventory_age_days FROM clean_inventory""")
