"""Sales reports over clean sales orders.

"Delivered" means the cleaned status is exactly 'Delivered'. Orders are first
reduced per customer, product or warehouse id, so the busiest customer (about
a tenth of all orders) is absorbed by partial aggregation before any join.
Entity-level windows (quartiles, rank in category) use distributed range
buckets instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import money_in, ratio_half_up, sql_money_in, sql_ratio_half_up, unscaled
from supplyops.operators.ordering import ntile, rank_desc
from supplyops.operators.sampling import sample_fraction
from supplyops.operators.sums import row_count
from supplyops.sources.storage import cut_lineage
from supplyops.plans.cleaning import first_rows_sql, with_clean_sql

CRORE = 7
LAKH = 6
DELIVERED = "Delivered"


def delivered(so: DataFrame) -> DataFrame:
    return so.where(F.col("status") == DELIVERED)


def _revenue_by(so: DataFrame, *keys: str) -> DataFrame:
    return so.groupBy(*keys).agg(row_count(so).alias("orders"), F.sum("total_amount").alias("_rev"))


SQL_DELIVERED = "(SELECT * FROM clean_sales_orders WHERE status = 'Delivered')"


def _so_sql(tables, body: str) -> str:
    return with_clean_sql(["sales_orders", *tables], body)


def revenue_by_month(so: DataFrame) -> DataFrame:
    """Delivered order count and revenue in crores per order month; month ascending."""
    g = _revenue_by(delivered(so), "order_month")
    return g.select("order_month", "orders", money_in("_rev", CRORE).alias("revenue_cr")).orderBy("order_month")


REVENUE_BY_MONTH_SQL = _so_sql([], f"""
SELECT order_month, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS revenue_cr
FROM {SQL_DELIVERED} GROUP BY order_month""")


def revenue_by_region(so: DataFrame) -> DataFrame:
    """Delivered order count and revenue per the order's own region; revenue descending."""
    g = _revenue_by(delivered(so), "region")
    return (g.select("region", "orders", money_in("_rev", CRORE).alias("revenue_cr"), "_rev")
            .orderBy(F.col("_rev").desc()).drop("_rev"))


REVENUE_BY_REGION_SQL = _so_sql([], f"""
SELECT region, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS revenue_cr
FROM {SQL_DELIVERED} GROUP BY region""")


def top_products(so: DataFrame, prod: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products (by id) with the largest rounded delivered revenue; ties by smaller id."""
    g = _revenue_by(delivered(so), "product_id").join(
        prod.select("product_id", "product_name", "velocity"), "product_id")
    g = g.withColumn("revenue_cr", money_in("_rev", CRORE))
    return (g.orderBy(F.col("revenue_cr").desc_nulls_last(), "product_id").limit(n)
            .select("product_name", "velocity", "orders", "revenue_cr"))


TOP_PRODUCTS_SQL = _so_sql(["products"], f"""
SELECT product_name, velocity, orders, revenue_cr FROM (
  SELECT product_id, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS revenue_cr
  FROM {SQL_DELIVERED} GROUP BY product_id) JOIN clean_products USING (product_id)
ORDER BY revenue_cr DESC NULLS LAST, product_id LIMIT 10""")


def sales_by_customer_type(so: DataFrame, cust: DataFrame) -> DataFrame:
    """Order count and revenue per customer type, every status included; revenue descending."""
    per = _revenue_by(so, "customer_id").join(cust.select("customer_id", "customer_type"), "customer_id")
    g = per.groupBy("customer_type").agg(F.sum("orders").alias("orders"), F.sum("_rev").alias("_rev"))
    return (g.select("customer_type", "orders", money_in("_rev", CRORE).alias("revenue_cr"), "_rev")
            .orderBy(F.col("_rev").desc()).drop("_rev"))


SALES_BY_CUSTOMER_TYPE_SQL = _so_sql(["customers"], f"""
SELECT customer_type, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS revenue_cr
FROM clean_sales_orders JOIN clean_customers USING (customer_id) GROUP BY customer_type""")


def _monthly_delivered(so: DataFrame, key: str = "order_month") -> DataFrame:
    return delivered(so).groupBy(key).agg(F.sum("total_amount").alias("_s"))


def revenue_running_total(so: DataFrame) -> DataFrame:
    """Monthly delivered revenue and its cumulative total, each rounded after summing."""
    g = _monthly_delivered(so)
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (g.select("order_month", money_in("_s", CRORE).alias("monthly_revenue_cr"),
                     money_in(F.sum("_s").over(upto), CRORE).alias("cumulative_revenue_cr"))
            .orderBy("order_month"))


REVENUE_RUNNING_TOTAL_SQL = _so_sql([], f"""
SELECT order_month, {sql_money_in('s', CRORE)} AS monthly_revenue_cr,
  {sql_money_in('sum(s) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', CRORE)}
    AS cumulative_revenue_cr
FROM (SELECT order_month, sum(total_amount) AS s FROM {SQL_DELIVERED} GROUP BY order_month)""")


def revenue_yoy(so: DataFrame) -> DataFrame:
    """Delivered revenue per year and its change in rupees from the previous year present."""
    g = _monthly_delivered(so, "order_year")
    prev = F.lag("_s").over(Window.orderBy("order_year"))
    return (g.select("order_year", money_in("_s", CRORE).alias("revenue_cr"),
                     ratio_half_up(unscaled(F.col("_s") - prev, 2), F.lit(100), 2).alias("yoy_change"))
            .orderBy("order_year"))


REVENUE_YOY_SQL = _so_sql([], f"""
SELECT order_year, {sql_money_in('s', CRORE)} AS revenue_cr,
  {sql_ratio_half_up('CAST((s - lag(s) OVER (ORDER BY order_year)) * 100 AS HUGEINT)', '100', 2)} AS yoy_change
FROM (SELECT order_year, sum(total_amount) AS s FROM {SQL_DELIVERED} GROUP BY order_year)""")


def top_customers(so: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest rounded delivered revenue, with their own region."""
    g = _revenue_by(delivered(so), "customer_id").join(
        cust.select("customer_id", "customer_name", "customer_type", "region"), "customer_id")
    g = g.withColumn("revenue_cr", money_in("_rev", CRORE))
    return (g.orderBy(F.col("revenue_cr").desc_nulls_last(), "customer_id").limit(n)
            .select("customer_name", "customer_type", "region", "orders", "revenue_cr"))


TOP_CUSTOMERS_SQL = _so_sql(["customers"], f"""
SELECT customer_name, customer_type, region, orders, revenue_cr FROM (
  SELECT customer_id, count(*) AS orders, {sql_money_in('sum(total_amount)', CRORE)} AS revenue_cr
  FROM {SQL_DELIVERED} GROUP BY customer_id) JOIN clean_customers USING (customer_id)
ORDER BY revenue_cr DESC NULLS LAST, customer_id LIMIT 10""")


def product_rank_in_category(so: DataFrame, prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Rank (with gaps) of each product by delivered revenue within its category name.

    A category id with two clean rows joins twice and so counts each order
    twice. The rank is computed from distributed global positions, so a
    category holding a third of all products does not land in one task.
    """
    per = _revenue_by(delivered(so), "product_id").join(
        prod.select("product_id", "product_name", "category_id"), "product_id")
    j = per.join(cat, "category_id").groupBy("category_name", "product_id", "product_name").agg(
        F.sum("_rev").alias("_rev"))
    ranked = rank_desc(j, ["category_name"], "_rev", ["product_id"], "rank_in_category")
    return ranked.select("category_name", "product_name", money_in("_rev", LAKH).alias("revenue_lakhs"),
                         "rank_in_category")


PRODUCT_RANK_IN_CATEGORY_SQL = _so_sql(["products", "categories"], f"""
SELECT category_name, product_name, {sql_money_in('r', LAKH)} AS revenue_lakhs,
  CAST(rank() OVER (PARTITION BY category_name ORDER BY r DESC) AS INTEGER) AS rank_in_category
FROM (SELECT category_name, product_id, product_name, sum(total_amount) AS r
      FROM {SQL_DELIVERED} JOIN clean_products USING (product_id) JOIN clean_categories USING (category_id)
      GROUP BY category_name, product_id, product_name)""")


def revenue_mom_growth(so: DataFrame) -> DataFrame:
    """Delivered revenue per month, the previous month with data and the growth in percent."""
    g = _monthly_delivered(so)
    prev = F.lag("_s").over(Window.orderBy("order_month"))
    g = g.withColumn("_p", prev)
    growth = ratio_half_up(unscaled((F.col("_s") - F.col("_p")) * 100, 2), unscaled("_p", 2), 1)
    return (g.select("order_month", money_in("_s", CRORE).alias("revenue_cr"),
                     money_in("_p", CRORE).alias("prev_month_cr"), growth.alias("mom_growth_pct"))
            .orderBy("order_month"))


REVENUE_MOM_GROWTH_SQL = _so_sql([], f"""
SELECT order_month, {sql_money_in('s', CRORE)} AS revenue_cr, {sql_money_in('p', CRORE)} AS prev_month_cr,
  {sql_ratio_half_up('CAST((s - p) * 100 * 100 AS HUGEINT)', 'CAST(p * 100 AS HUGEINT)', 1)} AS mom_growth_pct
FROM (SELECT order_month, s, lag(s) OVER (ORDER BY order_month) AS p
      FROM (SELECT order_month, sum(total_amount) AS s FROM {SQL_DELIVERED} GROUP BY order_month))""")


def _customer_revenue(so: DataFrame, cust: DataFrame) -> DataFrame:
    per = delivered(so).groupBy("customer_id").agg(F.sum("total_amount").alias("_rev"))
    return per.join(cust.select("customer_id", "customer_name"), "customer_id")


def customer_quartiles(so: DataFrame, cust: DataFrame, buckets: int = 4) -> DataFrame:
    """Equal-count revenue buckets of customers, 1 the highest (SQL ``ntile``), computed distributed."""
    per = _customer_revenue(so, cust)
    tiled = ntile(per, [F.col("_rev").desc(), F.col("customer_id").asc()], buckets, "customer_quartile")
    return (tiled.select("customer_name", money_in("_rev", LAKH).alias("revenue_lakhs"), "customer_quartile",
                         "_rev", "customer_id")
            .orderBy(F.col("_rev").desc(), "customer_id").drop("_rev", "customer_id"))


CUSTOMER_QUARTILES_SQL = _so_sql(["customers"], f"""
SELECT customer_name, {sql_money_in('r', LAKH)} AS revenue_lakhs,
  CAST(ntile(4) OVER (ORDER BY r DESC, customer_id) AS INTEGER) AS customer_quartile
FROM (SELECT customer_id, sum(total_amount) AS r FROM {SQL_DELIVERED} GROUP BY customer_id)
JOIN clean_customers USING (customer_id)""")


def approx_customer_quartiles(so: DataFrame, cust: DataFrame, buckets: int = 4,
                              accuracy: int = 100000) -> DataFrame:
    """Revenue buckets from approximate quantiles, bucket 1 the highest.

    Customers are ordered by revenue, then id. Each bucket ends at a revenue and,
    among the customers who have just that revenue, at an id, so buckets stay equal
    in size however many customers tie. Both edges are within ``1/accuracy`` of the
    exact ranks; only these few values reach the driver.
    """
    per = cut_lineage(_customer_revenue(so, cust).withColumn("_r", F.col("_rev").cast("double")))
    probs = [1.0 - k / buckets for k in range(1, buckets)]  # descending revenue edges
    revenue, customers = per.agg(F.percentile_approx("_r", probs, accuracy), F.count("*")).first()
    edges = []
    if customers:
        tied = [F.col("_r") == edge for edge in revenue]
        counts = per.agg(*[F.count_if(F.col("_r") > edge) for edge in revenue], *[F.count_if(tie) for tie in tied]).first()
        shares = [min(1.0, max(0.0, (customers * k / buckets - counts[k - 1]) / counts[k + buckets - 2])) for k in range(1, buckets)]
        ids = per.agg(*[F.percentile_approx(F.when(tie, F.col("customer_id")), share, accuracy) for tie, share in zip(tied, shares)]).first()
        edges = [(edge, last if share > 0 else None) for edge, last, share in zip(revenue, ids, shares)]
    above = F.lit(0)
    for edge, last in edges:
        behind = (F.col("_r") < edge) | ((F.col("_r") == edge) & (F.col("customer_id") > last if last is not None else F.lit(True)))
        above = above + behind.cast("int")
    return per.select("customer_id", "customer_name", money_in("_rev", LAKH).alias("revenue_lakhs"),
                    (above + 1).cast("int").alias("customer_quartile"))


def _warehouse_sides(wh: DataFrame, po: DataFrame, so: DataFrame) -> DataFrame:
    p = po.groupBy("warehouse_id").agg(row_count(po).alias("_a"), F.sum("total_amount").alias("_P"))
    s = so.groupBy("warehouse_id").agg(row_count(so).alias("_b"), F.sum("total_amount").alias("_S"))
    return wh.select("warehouse_id", "warehouse_name").join(p, "warehouse_id", "left").join(s, "warehouse_id", "left")


def warehouse_procurement_vs_sales(wh: DataFrame, po: DataFrame, so: DataFrame) -> DataFrame:
    """Procurement and sales per warehouse as a join of both order tables to the warehouse gives them.

    Joining purchases and sales to the warehouse at once repeats each purchase
    once per sale and vice versa, so procurement = P × max(1, sales count) and
    sales = S × max(1, purchase count). That closed form is computed from two
    per-warehouse aggregates instead of materialising the fan-out.
    """
    j = _warehouse_sides(wh, po, so)
    a = F.coalesce("_a", F.lit(0))
    b = F.coalesce("_b", F.lit(0))
    proc = F.col("_P") * F.when(b > 1, b).otherwise(F.lit(1))
    sales = F.col("_S") * F.when(a > 1, a).otherwise(F.lit(1))
    return (j.select("warehouse_name", money_in(proc, CRORE).alias("procurement_cr"),
                     money_in(sales, CRORE).alias("sales_cr"), "_P", "warehouse_id")
            .orderBy(F.col("_P").desc_nulls_last(), "warehouse_id").drop("_P", "warehouse_id"))


WAREHOUSE_PROCUREMENT_VS_SALES_SQL = with_clean_sql(["warehouses", "purchase_orders", "sales_orders"], f"""
SELECT w.warehouse_name, {sql_money_in('p.total * greatest(1, coalesce(s.orders, 0))', CRORE)} AS procurement_cr,
       {sql_money_in('s.total * greatest(1, coalesce(p.orders, 0))', CRORE)} AS sales_cr
FROM clean_warehouses w
LEFT JOIN (SELECT warehouse_id, count(*) AS orders, sum(total_amount) AS total FROM clean_purchase_orders GROUP BY warehouse_id) p
  ON w.warehouse_id = p.warehouse_id
LEFT JOIN (SELECT warehouse_id, count(*) AS orders, sum(total_amount) AS total FROM clean_sales_orders GROUP BY warehouse_id) s
  ON w.warehouse_id = s.warehouse_id""")


def warehouse_procurement_vs_sales_totals(wh: DataFrame, po: DataFrame, so: DataFrame) -> DataFrame:
    """True procurement and sales totals per warehouse, without the fan-out."""
    j = _warehouse_sides(wh, po, so)
    return (j.select("warehouse_name", money_in("_P", CRORE).alias("procurement_cr"),
                     money_in("_S", CRORE).alias("sales_cr"), "_P", "warehouse_id")
            .orderBy(F.col("_P").desc_nulls_last(), "warehouse_id").drop("_P", "warehouse_id"))


WAREHOUSE_PROCUREMENT_VS_SALES_TOTALS_SQL = with_clean_sql(["warehouses", "purchase_orders", "sales_orders"], f"""
SELECT w.warehouse_name, {sql_money_in('p.s', CRORE)} AS procurement_cr, {sql_money_in('s.s', CRORE)} AS sales_cr
FROM clean_warehouses w
LEFT JOIN (SELECT warehouse_id, sum(total_amount) AS s FROM clean_purchase_orders GROUP BY warehouse_id) p
  ON w.warehouse_id = p.warehouse_id
LEFT JOIN (SELECT warehouse_id, sum(total_amount) AS s FROM clean_sales_orders GROUP BY warehouse_id) s
  ON w.warehouse_id = s.warehouse_id""")


def sample_delivered_orders(so: DataFrame, fraction: float = 0.07, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly round(fraction × n) delivered orders (half to even)."""
    cols = ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price"]
    return sample_fraction(delivered(so).select(*cols), ["order_id"], fraction, seed).select(*cols)


def product_margin(so: DataFrame, lines: DataFrame, prod: DataFrame) -> DataFrame:
    """Gross margin per product: delivered revenue against the mean cost of buying the units sold.

    ``lines`` are order lines as recorded, one row per line id; lines without a cost
    or quantity don't count, since a filled value would pass for a price paid.
    Orders with an amount of 0 are left out: they stand for missing amounts.
    """
    sold = (delivered(so).where("total_amount <> 0").groupBy("product_id")
            .agg(F.sum("quantity").alias("units_sold"), F.sum("total_amount").cast("decimal(28,2)").alias("revenue")))
    bought = (lines.where("unit_cost IS NOT NULL AND quantity_ordered IS NOT NULL").groupBy("product_id")
              .agg(F.sum(F.col("quantity_ordered") * F.col("unit_cost")).cast("double").alias("cost"), F.sum("quantity_ordered").alias("units"))
              .select("product_id", F.when(F.col("units") != 0, F.col("cost") / F.col("units")).alias("mean_unit_cost")))
    margin = F.col("revenue").cast("double") - F.col("units_sold") * F.col("mean_unit_cost")
    return (sold.join(bought, "product_id", "left").join(prod.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "units_sold", "revenue", "mean_unit_cost", margin.alias("margin"),
                    F.when(F.col("revenue") != 0, margin * 100 / F.col("revenue").cast("double")).alias("margin_pct")))


PRODUCT_MARGIN_SQL = _so_sql(["products"], f"""
, bought AS (
  SELECT product_id, CAST(sum(quantity_ordered * unit_cost) AS DOUBLE) / nullif(sum(quantity_ordered), 0) AS mean_unit_cost
  FROM ({first_rows_sql('purchase_order_items')}) WHERE unit_cost IS NOT NULL AND quantity_ordered IS NOT NULL GROUP BY 1),
sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
  FROM {SQL_DELIVERED} WHERE total_amount <> 0 GROUP BY 1)
SELECT product_id, product_name, units_sold, revenue, mean_unit_cost,
  CAST(revenue AS DOUBLE) - units_sold * mean_unit_cost AS margin,
  (CAST(revenue AS DOUBLE) - units_sold * mean_unit_cost) * 100 / nullif(CAST(revenue AS DOUBLE), 0) AS margin_pct
FROM sold LEFT JOIN bought USING (product_id) LEFT JOIN clean_products USING (product_id)""")
