"""Tables behind dashboards: one row per sales order, and one per warehouse and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.functions.features import month_label
from supplyops.plans.sales import delivered

MONEY_SUM = "decimal(28,2)"


def order_facts(orders: DataFrame, shipments: DataFrame, returned: DataFrame) -> DataFrame:
    """Every sales order with its deliveries, returns and what is left of its amount.

    Shipments and returns are summed up per order first, so an order with two of each keeps
    one row and its refund counts once. An order is delivered on the day its last shipment
    arrives, and not before all have. Tables bucketed by ``order_id`` meet without a shuffle.
    """
    sent = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("is_delayed") == 1).alias("delayed_shipments"), F.min("ship_date").alias("first_ship_date"),
        F.when(F.count("actual_delivery_date") == F.count(F.lit(1)), F.max("actual_delivery_date")).alias("delivered_date"))
    back = returned.groupBy("order_id").agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refund_amount"))
    none = F.lit(0).cast("long")
    refund = F.coalesce("refund_amount", F.lit(0)).cast(MONEY_SUM)
    return orders.join(sent, "order_id", "left").join(back, "order_id", "left").select(
        "order_id", "customer_id", "product_id", "warehouse_id", "order_date", "status", "region", "total_amount",
        F.coalesce("shipments", none).alias("shipments"), F.coalesce("delayed_shipments", none).alias("delayed_shipments"),
        "first_ship_date", "delivered_date", F.date_diff("delivered_date", "order_date").alias("delivery_days"),
        F.coalesce("returns", none).alias("returns"), refund.alias("refund_amount"),
        (F.col("total_amount") - refund).cast(MONEY_SUM).alias("net_amount"))


def operations_overview(po: DataFrame, so: DataFrame, shipments: DataFrame, returned: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Purchases, delivered sales, shipments and returns per warehouse and month.

    Each table is summed up by itself before they meet, so no row counts twice. Orders count
    in the month they were placed, shipments when sent, returns when they came back. A
    return belongs to the warehouse of its order, or to none if the order is unknown.
    """
    one = F.lit(1)
    counts, sums = ("purchase_orders", "delivered_orders", "shipments", "delayed_shipments", "returns"), ("procurement", "revenue", "refunds")

    def monthly(table: DataFrame, day: str, **measures) -> DataFrame:
        found = table.groupBy("warehouse_id", month_label(day).alias("month")).agg(*[m.alias(name) for name, m in measures.items()])
        return found.select("warehouse_id", "month", *[F.col(c) if c in measures else F.lit(0).alias(c) for c in counts + sums])
    placed = returned.join(so.select("order_id", "warehouse_id"), "order_id", "left")
    parts = reduce(DataFrame.unionByName, [
        monthly(po, "order_date", purchase_orders=F.count(one), procurement=F.sum("total_amount")),
        monthly(delivered(so), "order_date", delivered_orders=F.count(one), revenue=F.sum("total_amount")),
        monthly(shipments, "ship_date", shipments=F.count(one), delayed_shipments=F.count_if(F.col("is_delayed") == 1)),
        monthly(placed, "return_date", returns=F.count(one), refunds=F.sum("refund_amount"))])
    total = parts.groupBy("warehouse_id", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts], *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in sums])
    return total.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id", "left").select(
        "warehouse_id", "warehouse_name", "month", "purchase_orders", "procurement", "delivered_orders", "revenue",
        "shipments", "delayed_shipments", "returns", "refunds")
