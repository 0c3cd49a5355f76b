"""Shipment delay reports over clean shipments.

``is_delayed`` is the flag recorded by the carrier feed; ``delay_severity``
is derived from dates. They are kept separate and may disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.functions.numeric import ratio_half_up, sql_ratio_half_up
from supplyops.operators.sums import row_count, value_count
from supplyops.plans.cleaning import with_clean_sql


def _delay_stats(ship: DataFrame, *keys) -> DataFrame:
    return ship.groupBy(*keys).agg(
        row_count(ship).alias("total"),
        F.sum("is_delayed").cast("long").alias("delayed"),
        F.sum("transit_days").cast("long").alias("_ts"),
        value_count(ship, "transit_days").alias("_tn"))


def _pct() -> F.Column:
    return ratio_half_up(F.col("delayed") * 100, F.col("total"), 1)


def _transit() -> F.Column:
    return ratio_half_up("_ts", "_tn", 1)


SQL_PCT = sql_ratio_half_up("sum(is_delayed) * 100", "count(*)", 1)
SQL_TRANSIT = sql_ratio_half_up("sum(transit_days)", "count(transit_days)", 1)


def _ship_sql(body: str) -> str:
    return with_clean_sql(["shipments"], body)


def shipment_summary(ship: DataFrame) -> DataFrame:
    """One row: shipments, delayed (recorded flag), delay percentage and mean transit days."""
    g = ship.agg(row_count(ship).alias("total"), F.sum("is_delayed").cast("long").alias("delayed"),
                 F.sum("transit_days").cast("long").alias("_ts"), value_count(ship, "transit_days").alias("_tn"))
    return g.select(F.col("total").alias("total_shipments"), "delayed", _pct().alias("delay_pct"),
                    _transit().alias("avg_transit_days"))


SHIPMENT_SUMMARY_SQL = _ship_sql(f"""
SELECT count(*) AS total_shipments, CAST(sum(is_delayed) AS BIGINT) AS delayed, {SQL_PCT} AS delay_pct,
  {SQL_TRANSIT} AS avg_transit_days FROM clean_shipments""")


def delay_by_partner(ship: DataFrame) -> DataFrame:
    """Delay and transit per carrier as spelled after stripping; delay percentage descending."""
    g = _delay_stats(ship, "shipment_partner")
    return (g.select("shipment_partner", "total", "delayed", _pct().alias("delay_pct"),
                     _transit().alias("avg_transit_days"))
            .orderBy(F.col("delay_pct").desc(), "shipment_partner"))


DELAY_BY_PARTNER_SQL = _ship_sql(f"""
SELECT shipment_partner, count(*) AS total, CAST(sum(is_delayed) AS BIGINT) AS delayed, {SQL_PCT} AS delay_pct,
  {SQL_TRANSIT} AS avg_transit_days FROM clean_shipments GROUP BY shipment_partner""")


def delay_by_region(ship: DataFrame) -> DataFrame:
    """Delay per destination region (NULL is its own group); delay percentage descending."""
    g = _delay_stats(ship, "destination_region")
    return (g.select("destination_region", "total", "delayed", _pct().alias("delay_pct"))
            .orderBy(F.col("delay_pct").desc(), "destination_region"))


DELAY_BY_REGION_SQL = _ship_sql(f"""
SELECT destination_region, count(*) AS total, CAST(sum(is_delayed) AS BIGINT) AS delayed, {SQL_PCT} AS delay_pct
FROM clean_shipments GROUP BY destination_region""")


def delay_severity_share(ship: DataFrame) -> DataFrame:
    """Shipments per severity label and their share of all shipments; count descending.

    The share window runs over the handful of severity labels only.
    """
    g = ship.groupBy("delay_severity").agg(row_count(ship).alias("shipments"))
    total = F.sum("shipments").over(Window.partitionBy())
    return (g.select("delay_severity", "shipments", ratio_half_up(F.col("shipments") * 100, total, 1).alias("pct"))
            .orderBy(F.col("shipments").desc(), "delay_severity"))


DELAY_SEVERITY_SHARE_SQL = _ship_sql(f"""
SELECT delay_severity, n AS shipments, {sql_ratio_half_up('n * 100', 'sum(n) OVER ()', 1)} AS pct
FROM (SELECT delay_severity, count(*) AS n FROM clean_shipments GROUP BY delay_severity)""")


def shipments_by_month(ship: DataFrame) -> DataFrame:
    """Shipments, delays and delay percentage per month of ship date; month ascending."""
    g = _delay_stats(ship.withColumn("ship_month", F.date_format("ship_date", "yyyy-MM")), "ship_month")
    return (g.select("ship_month", F.col("total").alias("total_shipments"), "delayed", _pct().alias("delay_pct"))
            .orderBy("ship_month"))


SHIPMENTS_BY_MONTH_SQL = _ship_sql(f"""
SELECT strftime(ship_date, '%Y-%m') AS ship_month, count(*) AS total_shipments,
  CAST(sum(is_delayed) AS BIGINT) AS delayed, {SQL_PCT} AS delay_pct FROM clean_shipments GROUP BY 1""")


def delay_by_vehicle(ship: DataFrame) -> DataFrame:
    """Delay percentage and mean transit per vehicle type; delay percentage descending."""
    g = _delay_stats(ship, "vehicle_type")
    return (g.select("vehicle_type", "total", _pct().alias("delay_pct"), _transit().alias("avg_transit"))
            .orderBy(F.col("delay_pct").desc(), "vehicle_type"))


DELAY_BY_VEHICLE_SQL = _ship_sql(f"""
SELECT vehicle_type, count(*) AS total, {SQL_PCT} AS delay_pct, {SQL_TRANSIT} AS avg_transit
FROM clean_shipments GROUP BY vehicle_type""")


def partner_delay_rank(ship: DataFrame) -> DataFrame:
    """Dense rank of carriers by the unrounded delayed / total ratio (window over carriers only)."""
    g = _delay_stats(ship, "shipment_partner")
    ratio = F.col("delayed").cast("double") / F.col("total")
    w = Window.orderBy(F.col("_r").desc())
    return (g.withColumn("_r", ratio)
            .select("shipment_partner", _pct().alias("delay_pct"), F.dense_rank().over(w).cast("int")
                    .alias("delay_rank")))


PARTNER_DELAY_RANK_SQL = _ship_sql(f"""
SELECT shipment_partner, {SQL_PCT} AS delay_pct,
  CAST(dense_rank() OVER (ORDER BY CAST(sum(is_delayed) AS DOUBLE) / count(*) DESC) AS INTEGER) AS delay_rank
FROM clean_shipments GROUP BY shipment_partner""")


def carrier_lane_delay(ship: DataFrame) -> DataFrame:
    """Delay and transit per carrier and destination region (a lane); delay percentage descending.

    Shows which carrier is late on which lane, so a region's delay can be
    traced to the carriers serving it.
    """
    g = _delay_stats(ship, "shipment_partner", "destination_region")
    return (g.select("shipment_partner", "destination_region", "total", "delayed", _pct().alias("delay_pct"),
                     _transit().alias("avg_transit_days"))
            .orderBy(F.col("delay_pct").desc(), "shipment_partner", "destination_region"))


CARRIER_LANE_DELAY_SQL = _ship_sql(f"""
SELECT shipment_partner, destination_region, count(*) AS total, CAST(sum(is_delayed) AS BIGINT) AS delayed,
  {SQL_PCT} AS delay_pct, {SQL_TRANSIT} AS avg_transit_days
FROM clean_shipments GROUP BY shipment_partner, destination_region""")
