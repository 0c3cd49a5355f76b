"""What to buy, from whom, and what to move or chase instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyops.plans.procurement import purchase_orders_as_of
from supplyops.plans.scoring import predicted_stock, vendor_risk_scores

#: A warehouse takes no transfers once this share of its capacity is in use, in percent.
FULL_PERCENT = 90
#: Costs this many times off are taken for mistyped.
MISTYPED_FACTOR = 10


def proposal_lines(inv: DataFrame, prod: DataFrame, wh: DataFrame, po: DataFrame, main_suppliers: DataFrame) -> DataFrame:
    """Stock rows predicted to need reorder, with the product's main supplier, the units to order and their cost."""
    wanted = predicted_stock(inv, prod, wh, po).where("reorder_predicted = 1 AND suggested_order_qty > 0")
    return wanted.join(main_suppliers.select("product_id", "supplier_id"), "product_id", "left").select(
        "supplier_id", "warehouse_id", "product_id", F.col("suggested_order_qty").alias("units"),
        (F.col("suggested_order_qty") * F.col("exact_price")).cast("decimal(38,3)").alias("cost"))


def purchase_proposals(lines: DataFrame, sup: DataFrame) -> DataFrame:
    """Draft purchase orders: the lines of each supplier and receiving warehouse. Products without a supplier form orders of their own."""
    orders = lines.groupBy("supplier_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("units").alias("units"), F.sum("cost").cast("decimal(38,3)").alias("cost"))
    return (orders.join(sup.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "warehouse_id", "order_lines", "units", "cost"))


def inventory_position(inv: DataFrame, po: DataFrame, poi: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Stock beside the units on order for it on ``as_of``, how many of them are overdue, and whether more must be ordered."""
    day, expected = F.lit(as_of).cast("date"), F.col("expected_delivery_date")
    pending = purchase_orders_as_of(po, as_of).where("status = 'Pending'").select("po_id").join(
        po.select("po_id", "warehouse_id", "expected_delivery_date"), "po_id")
    due = poi.select("po_id", "product_id", "quantity_ordered").join(pending, "po_id").groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity_ordered").alias("on_order"), F.sum(F.when(expected < day, F.col("quantity_ordered"))).alias("overdue"),
        F.min(F.when(expected >= day, expected)).alias("next_expected"))
    on_order = F.coalesce("on_order", F.lit(0).cast("long"))
    return inv.join(due, ["product_id", "warehouse_id"], "left").select(
        "product_id", "warehouse_id", "quantity_on_hand", "reorder_point", on_order.alias("on_order"),
        F.coalesce("overdue", F.lit(0).cast("long")).alias("overdue"), "next_expected",
        (F.col("quantity_on_hand") + on_order <= F.col("reorder_point")).cast("int").alias("reorder_needed"))


def backup_suppliers(main_suppliers: DataFrame, sup: DataFrame, po: DataFrame, poi: DataFrame) -> DataFrame:
    """For every product the least risky other active supplier that has delivered it before."""
    scores = vendor_risk_scores(sup, po).select("supplier_id", "risk_score")
    arrived = po.where("actual_delivery_date IS NOT NULL").select("po_id", "supplier_id")
    delivered = (poi.select("po_id", "product_id").distinct().join(arrived, "po_id").groupBy("product_id", "supplier_id")
                 .agg(F.count(F.lit(1)).alias("orders")))
    able = sup.where("is_active = 1").select("supplier_id", "supplier_name").join(scores.where("risk_score IS NOT NULL"), "supplier_id")
    main = main_suppliers.where("supplier_id IS NOT NULL").select("product_id", F.col("supplier_id").alias("main_id"))
    choice = F.min(F.struct("risk_score", "supplier_id", "supplier_name", "orders")).alias("backup")
    backup = delivered.join(main, "product_id").where("supplier_id <> main_id").join(able, "supplier_id").groupBy("product_id").agg(choice)
    return (main.withColumnRenamed("main_id", "supplier_id").join(scores, "supplier_id", "left").join(backup, "product_id", "left")
            .select("product_id", "supplier_id", "risk_score", F.col("backup.supplier_id").alias("backup_supplier_id"),
                    F.col("backup.supplier_name").alias("backup_supplier_name"), F.col("backup.risk_score").alias("backup_risk_score"),
                    F.coalesce("backup.orders", F.lit(0).cast("long")).alias("backup_orders")))


def stock_transfers(inv: DataFrame, wh: DataFrame) -> DataFrame:
    """Units to move from overstocked warehouses to those short of the same product that have room.

    Spare and missing units of a product are laid side by side, the largest amounts first;
    where a stretch of both overlaps, that many units move. A product has one stock row per
    warehouse, so few rows meet in the join.
    """
    def stretches(rows: DataFrame, units: Column, role: str) -> DataFrame:
        before = Window.partitionBy("product_id").orderBy(F.desc("n"), "warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
        upto = F.sum("n").over(before)
        return (rows.select("product_id", "warehouse_id", units.alias("n"))
                .select("product_id", F.col("warehouse_id").alias(f"{role}_warehouse_id"), (upto - F.col("n")).alias(f"{role}_start"), upto.alias(f"{role}_end")))
    stored = inv.groupBy("warehouse_id").agg(F.sum("quantity_on_hand").alias("stored"))
    with_room = (wh.where("capacity_units > 0").join(stored, "warehouse_id")
                 .where(F.col("stored") * 100 <= F.col("capacity_units") * FULL_PERCENT).select("warehouse_id"))
    spare = stretches(inv.where("stock_status = 'Overstock'"), F.col("quantity_on_hand") - 5 * F.col("reorder_point"), "from")
    missing = stretches(inv.where("quantity_on_hand < reorder_point").join(with_room, "warehouse_id", "left_semi"),
                        F.col("reorder_point") - F.col("quantity_on_hand"), "to")
    units = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (spare.join(missing, "product_id").withColumn("units", units).where("units > 0")
            .select("product_id", "from_warehouse_id", "to_warehouse_id", "units"))


def line_costs(lines: DataFrame) -> DataFrame:
    """Costs per product beside their exact median: ``product_id``, ``unit_cost``, ``lines``, ``cost_lines``, ``median_cost``, ``suspicious``.

    Lines are counted per cost first, so a product on a third of all lines brings only its
    different costs into one task. A cost is suspicious if it is nearer to ten times or a
    tenth of the median than to the median itself; two lines prove nothing.
    """
    product = Window.partitionBy("product_id")
    counted = (lines.where("unit_cost IS NOT NULL").groupBy("product_id", "unit_cost").agg(F.count(F.lit(1)).alias("lines"))
               .withColumn("cost_lines", F.sum("lines").over(product)).withColumn("upto", F.sum("lines").over(product.orderBy("unit_cost"))))
    low, high = (F.min(F.when(F.col("upto") >= F.expr(place), F.col("unit_cost"))).over(product) for place in ("(cost_lines + 1) div 2", "cost_lines div 2 + 1"))
    cost, median = F.col("unit_cost"), F.col("median_cost")
    off = (cost * cost > median * median * MISTYPED_FACTOR) | (cost * cost * MISTYPED_FACTOR < median * median)
    return (counted.withColumn("median_cost", ((low + high) / 2).cast("decimal(19,3)"))
            .withColumn("suspicious", (F.col("cost_lines") >= 3) & off).drop("upto"))


def line_cost_check(costs: DataFrame) -> DataFrame:
    """Lines, median cost and number of suspicious lines per product, from ``line_costs``."""
    return costs.groupBy("product_id").agg(
        F.sum("lines").alias("cost_lines"), F.first("median_cost").alias("median_cost"),
        F.coalesce(F.sum(F.when(F.col("suspicious"), F.col("lines"))), F.lit(0)).cast("long").alias("suspicious_lines"))


def suspicious_lines(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """The order lines with a suspicious cost, each with its product's median cost."""
    return lines.join(costs.where("suspicious").select("product_id", "unit_cost", "median_cost"), ["product_id", "unit_cost"])
