"""Supplier scorecards over clean suppliers and purchase orders.

Orders are first reduced to one row per supplier id (partial aggregation on
the order side absorbs the hottest suppliers), and only that small result is
joined to the supplier master. Reports that group by supplier *name* re-group
after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import money_in, ratio_half_up, sql_money_in, sql_ratio_half_up
from supplyops.operators.sums import row_count, value_count
from supplyops.plans.cleaning import with_clean_sql

CRORE = 7

# Traffic-light flags by rounded delay percentage (em dash U+2014).
RISK_GREEN = "Green — Low Risk"
RISK_YELLOW = "Yellow — Medium Risk"
RISK_RED = "Red — High Risk"


def supplier_order_stats(po: DataFrame) -> DataFrame:
    """One row per supplier id: order count, delayed count, lead-day sum/count, spend."""
    return po.groupBy("supplier_id").agg(
        row_count(po).alias("total_orders"),
        F.sum("is_delayed").cast("long").alias("delayed_orders"),
        value_count(po, "is_delayed").alias("_flag_n"),
        F.sum("lead_days").cast("long").alias("_lead_sum"),
        value_count(po, "lead_days").alias("_lead_n"),
        F.sum("delay_days").cast("long").alias("_delay_sum"),
        value_count(po, "delay_days").alias("_delay_n"),
        F.sum("total_amount").alias("_spend"),
    )


def _with_suppliers(sup: DataFrame, po: DataFrame) -> DataFrame:
    return supplier_order_stats(po).join(sup, "supplier_id")


def _delay_pct() -> F.Column:
    return ratio_half_up(F.col("delayed_orders") * 100, F.col("total_orders"), 1)


def _avg_lead() -> F.Column:
    return ratio_half_up(F.col("_lead_sum"), F.col("_lead_n"), 1)


SUPPLIER_STATS_SQL = """
, stats AS (SELECT supplier_id, count(*) AS total_orders, CAST(sum(is_delayed) AS BIGINT) AS delayed_orders,
              sum(lead_days) AS lead_sum, count(lead_days) AS lead_n, sum(total_amount) AS spend
            FROM clean_purchase_orders GROUP BY supplier_id)
, joined AS (SELECT * FROM stats JOIN clean_suppliers USING (supplier_id))"""

SQL_DELAY_PCT = sql_ratio_half_up("delayed_orders * 100", "total_orders", 1)
SQL_AVG_LEAD = sql_ratio_half_up("lead_sum", "lead_n", 1)


def _sup_sql(body: str) -> str:
    return with_clean_sql(["suppliers", "purchase_orders"], SUPPLIER_STATS_SQL + "\n" + body)


def supplier_delay_rates(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Delay scorecard per supplier with orders; delay percentage descending."""
    j = _with_suppliers(sup, po)
    return (j.select("supplier_id", "supplier_name", "profile", "total_orders", "delayed_orders",
                     _delay_pct().alias("delay_pct"), _avg_lead().alias("avg_lead_days"))
            .orderBy(F.col("delay_pct").desc(), "supplier_id"))


SUPPLIER_DELAY_RATES_SQL = _sup_sql(f"""
SELECT supplier_id, supplier_name, profile, total_orders, delayed_orders, {SQL_DELAY_PCT} AS delay_pct,
       {SQL_AVG_LEAD} AS avg_lead_days FROM joined""")


def top_suppliers_by_spend(sup: DataFrame, po: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` suppliers (by id) with the largest rounded spend; ties by smaller id."""
    j = _with_suppliers(sup, po).select(
        "supplier_id", "supplier_name", "profile", F.col("total_orders").alias("orders"),
        money_in("_spend", CRORE).alias("spend_cr"))
    return (j.orderBy(F.col("spend_cr").desc_nulls_last(), "supplier_id").limit(n)
            .select("supplier_name", "profile", "orders", "spend_cr"))


TOP_SUPPLIERS_BY_SPEND_SQL = _sup_sql(f"""
SELECT supplier_name, profile, orders, spend_cr FROM (
  SELECT supplier_id, supplier_name, profile, total_orders AS orders, {sql_money_in('spend', CRORE)} AS spend_cr
  FROM joined) ORDER BY spend_cr DESC NULLS LAST, supplier_id LIMIT 10""")


def supplier_performance_score(sup: DataFrame, po: DataFrame) -> DataFrame:
    """100 − 1.5 × delay% − 0.5 × (mean lead − 7), from unrounded inputs, rounded once.

    With d delayed of n orders and lead sum S over m orders the score is the
    exact ratio (207·n·m − 300·d·m − S·n) / (2·n·m).
    """
    j = _with_suppliers(sup, po)
    n, d, s, m = (F.col("total_orders"), F.col("delayed_orders"), F.col("_lead_sum"), F.col("_lead_n"))
    wide = "decimal(38,0)"
    num = (F.lit(207) * n.cast(wide) * m - F.lit(300) * d.cast(wide) * m - s.cast(wide) * n)
    score = ratio_half_up(num, F.lit(2) * n.cast(wide) * m, 1)
    return (j.select("supplier_name", "profile", _avg_lead().alias("avg_lead"), _delay_pct().alias("delay_pct"),
                     score.alias("performance_score"), "supplier_id")
            .orderBy(F.col("performance_score").desc(), "supplier_id").drop("supplier_id"))


SUPPLIER_PERFORMANCE_SCORE_SQL = _sup_sql(f"""
SELECT supplier_name, profile, {SQL_AVG_LEAD} AS avg_lead, {SQL_DELAY_PCT} AS delay_pct,
  {sql_ratio_half_up('207 * CAST(total_orders AS HUGEINT) * lead_n - 300 * CAST(delayed_orders AS HUGEINT) * lead_n'
                     ' - CAST(lead_sum AS HUGEINT) * total_orders', '2 * CAST(total_orders AS HUGEINT) * lead_n', 1)}
  AS performance_score FROM joined""")


def high_delay_suppliers(sup: DataFrame, po: DataFrame, above: float = 30.0) -> DataFrame:
    """Suppliers whose rounded delay percentage is strictly above ``above``."""
    j = _with_suppliers(sup, po).select("supplier_name", "region", _delay_pct().alias("delay_pct"),
                                        "total_orders", "supplier_id")
    return (j.where(F.col("delay_pct") > F.lit(float(above)))
            .orderBy(F.col("delay_pct").desc(), "supplier_id").drop("supplier_id"))


HIGH_DELAY_SUPPLIERS_SQL = _sup_sql(f"""
SELECT supplier_name, region, delay_pct, total_orders FROM (
  SELECT supplier_name, region, {SQL_DELAY_PCT} AS delay_pct, total_orders FROM joined) WHERE delay_pct > 30""")


def supplier_delay_rank(sup: DataFrame, po: DataFrame) -> DataFrame:
    """SQL ``rank()`` of suppliers by rounded delay percentage, highest first.

    Rounded percentages take at most 1,001 values, so suppliers are counted per
    value, that bounded table is ranked, and the ranks are broadcast back.
    """
    j = _with_suppliers(sup, po).select("supplier_name", _delay_pct().alias("delay_pct"))
    per_value = j.groupBy("delay_pct").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy(F.col("delay_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select("delay_pct", (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1)
                             .cast("int").alias("delay_rank"))
    return j.join(F.broadcast(ranks), "delay_pct").select("supplier_name", "delay_pct", "delay_rank")


SUPPLIER_DELAY_RANK_SQL = _sup_sql(f"""
SELECT supplier_name, delay_pct, CAST(rank() OVER (ORDER BY delay_pct DESC) AS INTEGER) AS delay_rank FROM (
  SELECT supplier_name, {SQL_DELAY_PCT} AS delay_pct FROM joined)""")


def supplier_monthly_spend(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Spend per supplier name and month beside the name's previous month with orders.

    The lag window is partitioned by name and holds one row per month.
    """
    per_id = po.groupBy("supplier_id", "order_month").agg(F.sum("total_amount").alias("_s"))
    named = per_id.join(sup.select("supplier_id", "supplier_name"), "supplier_id")
    g = named.groupBy("supplier_name", "order_month").agg(F.sum("_s").alias("_s"))
    w = Window.partitionBy("supplier_name").orderBy("order_month")
    return (g.select("supplier_name", "order_month", money_in("_s", CRORE).alias("monthly_spend_cr"),
                     money_in(F.lag("_s").over(w), CRORE).alias("prev_month_cr"))
            .orderBy("supplier_name", "order_month"))


SUPPLIER_MONTHLY_SPEND_SQL = with_clean_sql(["suppliers", "purchase_orders"], f"""
SELECT supplier_name, order_month, {sql_money_in('s', CRORE)} AS monthly_spend_cr,
  {sql_money_in('lag(s) OVER (PARTITION BY supplier_name ORDER BY order_month)', CRORE)} AS prev_month_cr
FROM (SELECT supplier_name, order_month, sum(total_amount) AS s
      FROM clean_purchase_orders JOIN clean_suppliers USING (supplier_id) GROUP BY supplier_name, order_month)""")


def delay_by_profile(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Mean delay days, mean lead days and order count per profile, averaged over orders."""
    j = _with_suppliers(sup, po)
    g = j.groupBy("profile").agg(
        F.sum("_delay_sum").alias("_ds"), F.sum("_delay_n").alias("_dn"),
        F.sum("_lead_sum").alias("_ls"), F.sum("_lead_n").alias("_ln"),
        F.sum("total_orders").alias("total_orders"))
    return g.select("profile", ratio_half_up("_ds", "_dn", 1).alias("avg_delay_days"),
                    ratio_half_up("_ls", "_ln", 1).alias("avg_lead_days"), "total_orders")


DELAY_BY_PROFILE_SQL = with_clean_sql(["suppliers", "purchase_orders"], f"""
SELECT profile, {sql_ratio_half_up('sum(delay_days)', 'count(delay_days)', 1)} AS avg_delay_days,
  {sql_ratio_half_up('sum(lead_days)', 'count(lead_days)', 1)} AS avg_lead_days, count(*) AS total_orders
FROM clean_purchase_orders JOIN clean_suppliers USING (supplier_id) GROUP BY profile""")


def supplier_on_time_trend(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Share of orders on time per supplier profile and month, by the recorded delay flag.

    Orders are counted per supplier and month before the join, so one supplier with
    many orders adds only a row per month to it.
    """
    per = po.groupBy("supplier_id", "order_month").agg(F.count("*").alias("total"), F.count_if(F.col("is_delayed") == 0).alias("on_time"))
    g = (per.join(sup.select("supplier_id", "profile"), "supplier_id").groupBy("profile", "order_month")
         .agg(F.sum("total").alias("total_orders"), F.sum("on_time").alias("on_time_orders")))
    return g.withColumn("on_time_pct", ratio_half_up(F.col("on_time_orders") * 100, "total_orders", 1)).orderBy("profile", "order_month")


SUPPLIER_ON_TIME_TREND_SQL = with_clean_sql(["suppliers", "purchase_orders"], f"""
SELECT profile, order_month, count(*) AS total_orders, count(*) FILTER (is_delayed = 0) AS on_time_orders,
  {sql_ratio_half_up('100 * count(*) FILTER (is_delayed = 0)', 'count(*)', 1)} AS on_time_pct
FROM clean_purchase_orders JOIN clean_suppliers USING (supplier_id) GROUP BY profile, order_month""")


def supplier_risk_tiers(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Orders, spend, delay and lead per supplier with a traffic-light flag on the rounded delay."""
    j = _with_suppliers(sup, po).select(
        "supplier_id", "supplier_name", "profile", "total_orders",
        money_in("_spend", CRORE).alias("spend_cr"), _delay_pct().alias("delay_pct"),
        _avg_lead().alias("avg_lead"))
    flag = (F.when(F.col("delay_pct") < 10, RISK_GREEN).when(F.col("delay_pct") < 30, RISK_YELLOW)
            .otherwise(RISK_RED))
    return j.withColumn("risk_flag", flag).orderBy(F.col("delay_pct").desc(), "supplier_id")


SUPPLIER_RISK_TIERS_SQL = _sup_sql(f"""
SELECT *, CASE WHEN delay_pct < 10 THEN '{RISK_GREEN}' WHEN delay_pct < 30 THEN '{RISK_YELLOW}'
  ELSE '{RISK_RED}' END AS risk_flag FROM (
  SELECT supplier_id, supplier_name, profile, total_orders, {sql_money_in('spend', CRORE)} AS spend_cr,
         {SQL_DELAY_PCT} AS delay_pct, {SQL_AVG_LEAD} AS avg_lead FROM joined)""")


def slow_suppliers(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Suppliers whose mean lead time exceeds the order-weighted mean over all orders.

    Compared exactly as S_s · n_all > S_all · n_s on integer sums.
    """
    overall = po.agg(F.struct(F.sum("lead_days").cast("long").alias("s"),
                              value_count(po, "lead_days").alias("n")).alias("o")).scalar()
    j = _with_suppliers(sup, po)
    wide = "decimal(38,0)"
    slower = (F.col("_lead_sum").cast(wide) * overall["n"]) > (overall["s"].cast(wide) * F.col("_lead_n"))
    return (j.where(slower & (F.col("_lead_n") > 0))
            .select("supplier_name", _avg_lead().alias("avg_lead_days"), "_lead_sum", "_lead_n", "supplier_id")
            .orderBy((F.col("_lead_sum") / F.col("_lead_n")).desc(), "supplier_id")
            .drop("_lead_sum", "_lead_n", "supplier_id"))


SLOW_SUPPLIERS_SQL = _sup_sql(f"""
SELECT supplier_name, {SQL_AVG_LEAD} AS avg_lead_days FROM joined
WHERE CAST(lead_sum AS HUGEINT) * (SELECT count(lead_days) FROM clean_purchase_orders)
    > (SELECT sum(lead_days) FROM clean_purchase_orders) * CAST(lead_n AS HUGEINT)""")
