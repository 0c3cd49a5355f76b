"""Returns reports over clean sales returns and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import money_in, ratio_half_up, sql_money_in, sql_ratio_half_up
from supplyops.operators.sums import row_count
from supplyops.plans.cleaning import first_rows_sql, with_clean_sql
from supplyops.plans.sales import SQL_DELIVERED, delivered

LAKH = 6


def return_rate(so: DataFrame, ret: DataFrame) -> DataFrame:
    """Returns over delivered orders, pairing each delivered order with each of its returns.

    An order returned twice counts twice in the denominator, as the outer join
    of orders to returns yields. Returns are counted per order first, so the
    join is one-to-one.
    """
    per_order = ret.groupBy("order_id").agg(F.count(F.lit(1)).alias("_r"))
    orders = delivered(so).select("order_id").join(per_order, "order_id", "left")
    r = F.coalesce("_r", F.lit(0))
    g = orders.agg(F.coalesce(F.sum(r), F.lit(0)).cast("long").alias("total_returns"),
                   F.coalesce(F.sum(F.when(r > 1, r).otherwise(F.lit(1))), F.lit(0)).cast("long")
                   .alias("total_orders"))
    return g.select("total_returns", "total_orders",
                    ratio_half_up(F.col("total_returns") * 100, F.col("total_orders"), 2).alias("return_rate_pct"))


RETURN_RATE_SQL = with_clean_sql(["sales_orders", "sales_returns"], f"""
SELECT count(r.return_id) AS total_returns, count(*) AS total_orders,
  {sql_ratio_half_up('count(r.return_id) * 100', 'count(*)', 2)} AS return_rate_pct
FROM {SQL_DELIVERED} o LEFT JOIN clean_sales_returns r ON o.order_id = r.order_id""")


def returns_by_reason(ret: DataFrame) -> DataFrame:
    """Returns, refunds and share of all returns per reason (rejected included); count descending."""
    g = ret.groupBy("return_reason").agg(row_count(ret).alias("count"), F.sum("refund_amount").alias("_ref"))
    total = F.sum("count").over(Window.partitionBy())
    return (g.select("return_reason", "count", money_in("_ref", LAKH).alias("refund_lakhs"),
                     ratio_half_up(F.col("count") * 100, total, 1).alias("pct"))
            .orderBy(F.col("count").desc(), "return_reason"))


RETURNS_BY_REASON_SQL = with_clean_sql(["sales_returns"], f"""
SELECT return_reason, n AS count, {sql_money_in('ref', LAKH)} AS refund_lakhs,
  {sql_ratio_half_up('n * 100', 'sum(n) OVER ()', 1)} AS pct
FROM (SELECT return_reason, count(*) AS n, sum(refund_amount) AS ref FROM clean_sales_returns GROUP BY 1)""")


def most_returned_products(ret: DataFrame, prod: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most returns (ties by smaller id), with their refunds."""
    g = ret.groupBy("product_id").agg(row_count(ret).alias("return_count"),
                                       F.sum("refund_amount").alias("_ref"))
    j = g.join(prod.select("product_id", "product_name", "velocity"), "product_id")
    return (j.orderBy(F.col("return_count").desc(), "product_id").limit(n)
            .select("product_name", "velocity", "return_count", money_in("_ref", LAKH).alias("refund_lakhs")))


MOST_RETURNED_PRODUCTS_SQL = with_clean_sql(["sales_returns", "products"], f"""
SELECT product_name, velocity, n AS return_count, {sql_money_in('ref', LAKH)} AS refund_lakhs
FROM (SELECT product_id, count(*) AS n, sum(refund_amount) AS ref FROM clean_sales_returns GROUP BY product_id)
JOIN clean_products USING (product_id) ORDER BY n DESC, product_id LIMIT 10""")


def returns_by_month(ret: DataFrame) -> DataFrame:
    """Returns and refunds per month of return date; month ascending."""
    g = ret.groupBy("return_month").agg(row_count(ret).alias("returns"), F.sum("refund_amount").alias("_ref"))
    return g.select("return_month", "returns", money_in("_ref", LAKH).alias("refund_lakhs")).orderBy("return_month")


RETURNS_BY_MONTH_SQL = with_clean_sql(["sales_returns"], f"""
SELECT return_month, count(*) AS returns, {sql_money_in('sum(refund_amount)', LAKH)} AS refund_lakhs
FROM clean_sales_returns GROUP BY return_month""")


def returns_by_supplier(so: DataFrame, ret: DataFrame, main_suppliers: DataFrame, sup: DataFrame) -> DataFrame:
    """Delivered orders, returns, refunds and return rate per main supplier of the product.

    ``main_suppliers`` has one row per product. Orders and returns are counted per
    product before they meet it, so a best-selling product is no hot join key.
    Products without a known supplier share one row with a null ``supplier_id``.
    """
    orders = delivered(so).groupBy("product_id").agg(F.count("*").alias("orders"))
    returned = ret.groupBy("product_id").agg(F.count("*").alias("returns"), F.sum("refund_amount").alias("refunds"))
    per_product = (orders.select("product_id", "orders", F.lit(0).cast("long").alias("returns"), F.lit(None).cast("decimal(28,2)").alias("refunds"))
                   .union(returned.select("product_id", F.lit(0).cast("long"), "returns", F.col("refunds").cast("decimal(28,2)"))))
    per_supplier = per_product.join(main_suppliers, "product_id", "left").groupBy("supplier_id").agg(
        F.sum("orders").alias("delivered_orders"), F.sum("returns").alias("return_count"),
        F.coalesce(F.sum("refunds"), F.lit(0)).cast("decimal(28,2)").alias("refund_amount"))
    return (per_supplier.join(sup.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "delivered_orders", "return_count", "refund_amount",
                    ratio_half_up(F.col("return_count") * 100, "delivered_orders", 2).alias("return_rate_pct")))


RETURNS_BY_SUPPLIER_SQL = with_clean_sql(["sales_orders", "sales_returns", "suppliers"], f"""
, main AS ({first_rows_sql('product_suppliers')}),
moves AS (SELECT product_id, 1 AS o, 0 AS r, 0 AS refund FROM {SQL_DELIVERED}
          UNION ALL SELECT product_id, 0, 1, refund_amount FROM clean_sales_returns)
SELECT m.supplier_id, any_value(s.supplier_name) AS supplier_name, CAST(sum(o) AS BIGINT) AS delivered_orders,
  CAST(sum(r) AS BIGINT) AS return_count, CAST(coalesce(sum(refund), 0) AS DECIMAL(28,2)) AS refund_amount,
  {sql_ratio_half_up('sum(r) * 100', 'sum(o)', 2)} AS return_rate_pct
FROM moves LEFT JOIN main m USING (product_id) LEFT JOIN clean_suppliers s ON s.supplier_id = m.supplier_id
GROUP BY m.supplier_id""")
