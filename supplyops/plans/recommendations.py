"""Rule-based action cards.

Each rule is a one-row aggregate filtered on its own condition, so a rule
that does not fire yields no row and the whole card list stays one lazy plan;
nothing is collected to the driver. Cards come out in rule order. Only the
``finding`` depends on the data; ``action`` and ``impact`` are fixed text per
rule and can be replaced through ``texts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.functions.numeric import half_even
from supplyops.plans.inventory import stock_by_warehouse
from supplyops.plans.sales import delivered
from supplyops.plans.cleaning import with_clean_sql
from supplyops.plans.scoring import HIGH_RISK, VENDOR_SCORES_CTES

CARD_COLUMNS = ["priority", "area", "finding", "action", "impact"]

DEFAULT_TEXTS = {
    "vendors": ("Open vendor_risk_scores and treat the highest scores first.",
                "supplier_on_time_trend shows within a month whether it helps"),
    "stockouts": ("Work through the rows of stockouts, then those of below_reorder_point.",
                  "reorder_summary counts what remains"),
    "crowding": ("Compare the sites in warehouse_health and look up their surplus in overstocked.",
                 "warehouse_utilization falls below the limit again"),
    "regions": ("Find the lanes behind the delays in carrier_lane_delay.",
                "delay_by_region shows the change per region"),
    "returns": ("Start from most_returned_products and the reasons in returns_by_reason.",
                "return_rate shows the effect"),
}


def _card(one_row: DataFrame, rule: int, priority: str, area: str, finding: F.Column, texts) -> DataFrame:
    action, impact = texts
    return one_row.select(F.lit(rule).alias("_rule"), F.lit(priority).alias("priority"), F.lit(area).alias("area"),
                          finding.alias("finding"), F.lit(action).alias("action"), F.lit(impact).alias("impact"))


def rule_high_risk_vendors(scores: DataFrame, texts=DEFAULT_TEXTS["vendors"]) -> DataFrame:
    n = scores.agg(F.count(F.when(F.col("risk_category") == HIGH_RISK, 1)).alias("n")).where("n > 0")
    return _card(n, 1, "HIGH", "Supplier Management",
                 F.format_string("%d vendors have risk score > 60", F.col("n")), texts)


def rule_stockouts(predictions: DataFrame, texts=DEFAULT_TEXTS["stockouts"]) -> DataFrame:
    n = predictions.agg(F.count(F.when(F.col("quantity_on_hand") == 0, 1)).alias("n")).where("n > 0")
    return _card(n, 2, "CRITICAL", "Inventory Management",
                 F.format_string("%d SKUs are completely out of stock", F.col("n")), texts)


def rule_overcrowded(inv: DataFrame, wh: DataFrame, above: float = 90.0,
                     texts=DEFAULT_TEXTS["crowding"]) -> DataFrame:
    """Warehouses whose stock exceeds ``above`` percent of capacity, named in id order.

    Warehouses are a small master table, so their names are gathered with
    ``collect_list`` in one aggregate.
    """
    j = stock_by_warehouse(inv).join(wh, "warehouse_id")
    cap = F.col("capacity_units")
    over = j.where((cap != 0) & ((F.col("total_stock") * 100).cast("double") / cap > F.lit(float(above))))
    g = over.agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list(F.struct("warehouse_id", "warehouse_name"))).alias("_w")).where("n > 0")
    names = F.array_join(F.transform(F.col("_w"), lambda x: x["warehouse_name"]), ", ")
    return _card(g, 3, "HIGH", "Warehouse Operations",
                 F.format_string("%d warehouses above %s%% capacity: %s", F.col("n"),
                                 F.lit(_plain_number(above)), names), texts)


def rule_delayed_regions(ship: DataFrame, above: float = 20.0, texts=DEFAULT_TEXTS["regions"]) -> DataFrame:
    per = (ship.where(F.col("destination_region").isNotNull()).groupBy("destination_region")
           .agg(((F.sum("is_delayed") * 100).cast("double") / F.count("is_delayed")).alias("_pct")))
    late = per.where(F.col("_pct") > F.lit(float(above)))
    g = late.agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("destination_region")).alias("_r")).where("n > 0")
    quoted = F.transform(F.col("_r"), lambda r: F.concat(F.lit("'"), r, F.lit("'")))
    return _card(g, 4, "MEDIUM", "Logistics",
                 F.format_string("Regions [%s] have delay rate > %s%%", F.array_join(quoted, ", "),
                                 F.lit(_plain_number(above))), texts)


def rule_return_rate(so: DataFrame, ret: DataFrame, above: float = 5.0, texts=DEFAULT_TEXTS["returns"]) -> DataFrame:
    """All clean returns over delivered orders, in percent, shown half to even to 1 place."""
    returns = ret.agg(F.count(F.lit(1))).scalar()
    orders = delivered(so).agg(F.count(F.lit(1)).alias("_o"))
    g = orders.where("_o > 0").withColumn("_rate", returns * 100.0 / F.col("_o"))
    g = g.where(F.col("_rate") > F.lit(float(above)))
    return _card(g, 5, "MEDIUM", "Quality Control",
                 F.format_string("Overall return rate is %.1f%% (threshold: %s%%)", half_even("_rate", 1),
                                 F.lit(_plain_number(above))), texts)


def _plain_number(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def recommendations(scores: DataFrame, predictions: DataFrame, inv: DataFrame, wh: DataFrame, ship: DataFrame,
                    so: DataFrame, ret: DataFrame, texts=DEFAULT_TEXTS) -> DataFrame:
    """The zero to five cards that fired, in rule order, with five text columns."""
    cards = (rule_high_risk_vendors(scores, texts["vendors"])
             .unionByName(rule_stockouts(predictions, texts["stockouts"]))
             .unionByName(rule_overcrowded(inv, wh, texts=texts["crowding"]))
             .unionByName(rule_delayed_regions(ship, texts=texts["regions"]))
             .unionByName(rule_return_rate(so, ret, texts=texts["returns"])))
    return cards.orderBy("_rule").select(*CARD_COLUMNS)


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_card(rule: int, priority: str, area: str, finding: str, texts, source: str) -> str:
    action, impact = texts
    return (f"SELECT {rule} AS rule, '{priority}' AS priority, '{area}' AS area, {finding} AS finding, "
            f"{_sql_text(action)} AS action, {_sql_text(impact)} AS impact FROM {source}")


RECOMMENDATIONS_SQL = with_clean_sql(
    ["suppliers", "purchase_orders", "inventory", "products", "warehouses", "shipments", "sales_orders",
     "sales_returns"],
    VENDOR_SCORES_CTES + f"""
, c1 AS (SELECT count(*) AS n FROM scores WHERE risk_category = '{HIGH_RISK}')
, c2 AS (SELECT count(*) AS n FROM clean_inventory i JOIN clean_products USING (product_id)
         JOIN clean_warehouses USING (warehouse_id) WHERE i.quantity_on_hand = 0)
, c3 AS (SELECT count(*) AS n, string_agg(warehouse_name, ', ' ORDER BY warehouse_id) AS names
         FROM (SELECT warehouse_id, sum(quantity_on_hand) AS s FROM clean_inventory GROUP BY warehouse_id)
         JOIN clean_warehouses USING (warehouse_id)
         WHERE capacity_units <> 0 AND CAST(s * 100 AS DOUBLE) / capacity_units > 90)
, c4 AS (SELECT count(*) AS n, string_agg('''' || destination_region || '''', ', ' ORDER BY destination_region)
           AS names
         FROM (SELECT destination_region, CAST(sum(is_delayed) * 100 AS DOUBLE) / count(is_delayed) AS p
               FROM clean_shipments WHERE destination_region IS NOT NULL GROUP BY destination_region)
         WHERE p > 20)
, c5 AS (SELECT (SELECT count(*) FROM clean_sales_returns) * 100.0 / o AS r
         FROM (SELECT count(*) AS o FROM clean_sales_orders WHERE status = 'Delivered') WHERE o > 0)
SELECT priority, area, finding, action, impact FROM (
  {_sql_card(1, "HIGH", "Supplier Management", "n || ' vendors have risk score > 60'", DEFAULT_TEXTS["vendors"],
             "c1 WHERE n > 0")}
  UNION ALL
  {_sql_card(2, "CRITICAL", "Inventory Management", "n || ' SKUs are completely out of stock'",
             DEFAULT_TEXTS["stockouts"], "c2 WHERE n > 0")}
  UNION ALL
  {_sql_card(3, "HIGH", "Warehouse Operations", "n || ' warehouses above 90% capacity: ' || names",
             DEFAULT_TEXTS["crowding"], "c3 WHERE n > 0")}
  UNION ALL
  {_sql_card(4, "MEDIUM", "Logistics", "'Regions [' || names || '] have delay rate > 20%'", DEFAULT_TEXTS["regions"],
             "c4 WHERE n > 0")}
  UNION ALL
  {_sql_card(5, "MEDIUM", "Quality Control",
             "'Overall return rate is ' || printf('%.1f', round_even(r * 10, 0) / 10) || '% (threshold: 5%)'",
             DEFAULT_TEXTS["returns"], "c5 WHERE r > 5")}
) ORDER BY rule""")
