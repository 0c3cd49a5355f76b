"""Rule-based scoring: vendor risk and stock reorder predictions.

Nothing is trained: the vendor risk score is a weighted sum of the measured
delay rate, the supplier's master return rate and a lead-time score, and a
stock row is predicted to need reorder when its days of stock fall short of
the mean purchase lead time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.functions.numeric import clip, half_even
from supplyops.plans.cleaning import with_clean_sql

# Risk score weights and scaling.
DELAY_WEIGHT, RETURN_WEIGHT, LEAD_WEIGHT = 50.0, 30.0, 0.20
LEAD_SCALE_DAYS = 30.0

# Risk categories, right-closed: (-1,30] Low, (30,60] Medium, (60,100] High.
LOW_RISK, MEDIUM_RISK, HIGH_RISK = "Low Risk", "Medium Risk", "High Risk"

# Recommended actions by score: >= 60, >= 30, otherwise.
ACTION_REVIEW = "Immediate SLA review. Identify backup supplier."
ACTION_MONITOR = "Monitor closely. Set delay penalty clauses."
ACTION_CONTINUE = "Continue. Preferred vendor for critical SKUs."

# Stock urgency labels (em dashes; '&lt;' is literal text in the labels).
URGENCY_CRITICAL = "Critical — Stock Out"
URGENCY_HIGH = "High — &lt;7 days"
URGENCY_MEDIUM = "Medium — &lt;20 days"
URGENCY_LOW = "Low"

VENDOR_COLUMNS = ["supplier_id", "supplier_name", "delay_rate", "return_rate", "avg_lead_time_days", "profile",
                  "supplier_tier", "total_orders", "actual_delay_rate", "avg_actual_lead", "total_spend",
                  "lead_score", "risk_score", "risk_category", "recommended_action"]


def risk_category(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when((s > -1) & (s <= 30), LOW_RISK).when((s > 30) & (s <= 60), MEDIUM_RISK)
            .when((s > 60) & (s <= 100), HIGH_RISK))


def recommended_action(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= 60, ACTION_REVIEW).when(s >= 30, ACTION_MONITOR).otherwise(ACTION_CONTINUE)


def riskiest_first(scores: DataFrame) -> DataFrame:
    return scores.orderBy(F.col("risk_score").desc_nulls_last(), "supplier_id")


def vendor_risk_scores(sup: DataFrame, po: DataFrame) -> DataFrame:
    """Risk score, category and action per supplier with orders and a known tier; score descending."""
    per = po.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_dn"),
        F.sum("lead_days").alias("_l"), F.count("lead_days").alias("_ln"),
        F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(18,2)")).alias("_spend"))
    j = per.join(sup.where(F.col("supplier_tier").isNotNull()), "supplier_id")
    j = j.withColumns({
        "actual_delay_rate": F.col("_d").cast("double") / F.col("_dn"),
        "avg_actual_lead": F.col("_l").cast("double") / F.col("_ln"),
        "total_spend": F.col("_spend").cast("double"),
    })
    j = j.withColumn("lead_score", clip(F.col("avg_actual_lead") / LEAD_SCALE_DAYS * 100.0, 0.0, 100.0))
    raw = (F.col("actual_delay_rate") * DELAY_WEIGHT + F.col("return_rate") * RETURN_WEIGHT
           + F.col("lead_score") * LEAD_WEIGHT)
    j = j.withColumn("risk_score", half_even(clip(raw, 0.0, 100.0), 2))
    j = j.withColumns({"risk_category": risk_category("risk_score"),
                       "recommended_action": recommended_action("risk_score")})
    return riskiest_first(j.select(*VENDOR_COLUMNS))


VENDOR_SCORES_CTES = f"""
, per AS (SELECT supplier_id, count(*) AS total_orders, CAST(sum(is_delayed) AS DOUBLE) / count(is_delayed) AS adr,
            CAST(sum(lead_days) AS DOUBLE) / count(lead_days) AS lead,
            CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_spend
          FROM clean_purchase_orders GROUP BY supplier_id)
, s1 AS (SELECT s.supplier_id, supplier_name, delay_rate, return_rate, avg_lead_time_days, profile, supplier_tier,
           total_orders, adr AS actual_delay_rate, lead AS avg_actual_lead, total_spend,
           CASE WHEN lead / 30.0 * 100.0 < 0 THEN 0.0 WHEN lead / 30.0 * 100.0 > 100 THEN 100.0
                ELSE lead / 30.0 * 100.0 END AS lead_score
         FROM per JOIN clean_suppliers s USING (supplier_id) WHERE supplier_tier IS NOT NULL)
, s2 AS (SELECT *, round_even(CASE WHEN x < 0 THEN 0.0 WHEN x > 100 THEN 100.0 ELSE x END * 100.0, 0) / 100.0
           AS risk_score FROM (SELECT *, actual_delay_rate * 50.0 + return_rate * 30.0 + lead_score * 0.2 AS x
                               FROM s1))
, scores AS (SELECT supplier_id, supplier_name, delay_rate, return_rate, avg_lead_time_days, profile, supplier_tier,
  total_orders, actual_delay_rate, avg_actual_lead, total_spend, lead_score, risk_score,
  CASE WHEN risk_score > -1 AND risk_score <= 30 THEN '{LOW_RISK}' WHEN risk_score > 30 AND risk_score <= 60
       THEN '{MEDIUM_RISK}' WHEN risk_score > 60 AND risk_score <= 100 THEN '{HIGH_RISK}' END AS risk_category,
  CASE WHEN risk_score >= 60 THEN '{ACTION_REVIEW}' WHEN risk_score >= 30 THEN '{ACTION_MONITOR}'
       ELSE '{ACTION_CONTINUE}' END AS recommended_action
FROM s2)"""

VENDOR_RISK_SCORES_SQL = with_clean_sql(["suppliers", "purchase_orders"], VENDOR_SCORES_CTES + "\nSELECT * FROM scores")


def vendor_risk_summary(scores: DataFrame) -> DataFrame:
    """One row: vendors per risk category, zeros included."""
    cat = F.col("risk_category")
    return scores.agg(
        F.count(F.when(cat == HIGH_RISK, 1)).alias("high_risk"),
        F.count(F.when(cat == MEDIUM_RISK, 1)).alias("medium_risk"),
        F.count(F.when(cat == LOW_RISK, 1)).alias("low_risk"))


VENDOR_RISK_SUMMARY_SQL = with_clean_sql(["suppliers", "purchase_orders"], VENDOR_SCORES_CTES + f"""
SELECT count(*) FILTER (WHERE risk_category = '{HIGH_RISK}') AS high_risk,
  count(*) FILTER (WHERE risk_category = '{MEDIUM_RISK}') AS medium_risk,
  count(*) FILTER (WHERE risk_category = '{LOW_RISK}') AS low_risk FROM scores""")

REORDER_COLUMNS = ["product_id", "product_name", "warehouse_name", "velocity", "quantity_on_hand", "reorder_point",
                   "days_of_stock_left", "reorder_predicted", "urgency", "suggested_order_qty", "unit_price"]


def urgency(qty, days) -> F.Column:
    q = F.col(qty) if isinstance(qty, str) else qty
    d = F.col(days) if isinstance(days, str) else days
    return (F.when(q == 0, URGENCY_CRITICAL).when(d < 7, URGENCY_HIGH).when(d < 20, URGENCY_MEDIUM)
            .otherwise(URGENCY_LOW))


def soonest_first(predictions: DataFrame) -> DataFrame:
    return predictions.orderBy("days_of_stock_left", "product_id", "warehouse_name")


def predicted_stock(inv: DataFrame, prod: DataFrame, wh: DataFrame, po: DataFrame) -> DataFrame:
    """Every matched stock row with a reorder prediction against the mean purchase lead time.

    Beside the columns of ``reorder_predictions`` it has ``warehouse_id`` and the ``exact_price``.
    ``days < mean`` is tested exactly as days × count < sum of lead days; the
    one-row mean is a scalar subquery computed once.
    """
    mean = po.agg(F.struct(F.sum("lead_days").cast("long").alias("s"),
                           F.count("lead_days").alias("n")).alias("m")).scalar()
    j = (inv.join(prod.select("product_id", "product_name", "velocity", "unit_price"), "product_id")
         .join(wh.select("warehouse_id", "warehouse_name"), "warehouse_id")
         .withColumns({"_ls": mean["s"], "_ln": mean["n"]}))
    wide = "decimal(38,0)"
    predicted = (F.col("_ln") > 0) & (
        F.col("days_of_stock_left").cast(wide) * F.col("_ln") < F.col("_ls").cast(wide))
    j = j.withColumn("reorder_predicted", F.when(predicted, 1).otherwise(0).cast("int"))
    j = j.withColumns({
        "urgency": urgency("quantity_on_hand", "days_of_stock_left"),
        "suggested_order_qty": F.when(F.col("reorder_predicted") == 1, F.col("reorder_point") * 2)
        .otherwise(F.lit(0)).cast("long"),
        "exact_price": F.col("unit_price"),
        "unit_price": F.col("unit_price").cast("double"),
    })
    return j.select("warehouse_id", "exact_price", *REORDER_COLUMNS)


def reorder_predictions(inv: DataFrame, prod: DataFrame, wh: DataFrame, po: DataFrame) -> DataFrame:
    """The reorder prediction of every matched stock row, fewest days of stock first."""
    return soonest_first(predicted_stock(inv, prod, wh, po).select(*REORDER_COLUMNS))


REORDER_PREDICTIONS_SQL = with_clean_sql(["inventory", "products", "warehouses", "purchase_orders"], f"""
, m AS (SELECT sum(lead_days) AS ls, count(lead_days) AS ln FROM clean_purchase_orders)
, p AS (SELECT product_id, product_name, warehouse_name, velocity, quantity_on_hand, i.reorder_point,
          days_of_stock_left, CAST(CASE WHEN ln > 0 AND CAST(days_of_stock_left AS HUGEINT) * ln < ls THEN 1 ELSE 0
          END AS INTEGER) AS reorder_predicted, CAST(unit_price AS DOUBLE) AS unit_price
        FROM clean_inventory i JOIN clean_products USING (product_id) JOIN clean_warehouses USING (warehouse_id), m)
SELECT product_id, product_name, warehouse_name, velocity, quantity_on_hand, reorder_point, days_of_stock_left,
  reorder_predicted, CASE WHEN quantity_on_hand = 0 THEN '{URGENCY_CRITICAL}' WHEN days_of_stock_left < 7
  THEN '{URGENCY_HIGH}' WHEN days_of_stock_left < 20 THEN '{URGENCY_MEDIUM}' ELSE 'Low' END AS urgency,
  CAST(CASE WHEN reorder_predicted = 1 THEN reorder_point * 2 ELSE 0 END AS BIGINT) AS suggested_order_qty,
  unit_price FROM p""")


def reorder_summary(predictions: DataFrame) -> DataFrame:
    """One row: stock rows predicted to need reorder and critical stock-outs."""
    return predictions.agg(
        F.count(F.when(F.col("reorder_predicted") == 1, 1)).alias("needing_reorder"),
        F.count(F.when(F.col("urgency") == URGENCY_CRITICAL, 1)).alias("critical"))


REORDER_SUMMARY_SQL = REORDER_PREDICTIONS_SQL.replace("\nSELECT product_id, product_name, warehouse_name, velocity,",
                                                      "\n, r AS (SELECT product_id, product_name, warehouse_name, "
                                                      "velocity,", 1) + f""")
SELECT count(*) FILTER (WHERE reorder_predicted = 1) AS needing_reorder,
  count(*) FILTER (WHERE urgency = '{URGENCY_CRITICAL}') AS critical FROM r"""
