"""Streaming jobs: the clean sales order table and two running reports.

Each job can be stopped and restarted with the same ``state_dir``; progress is
kept in ``state_dir/checkpoint`` and the keyed table and per-batch deltas in
``state_dir`` as well. After each batch the report stands in the catalog tables
``supplyops.streamed_revenue_by_month`` and ``supplyops.streamed_delay_by_region``, so
readers always find the latest one, and the final result equals the batch report over all
rows whatever the batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyops.functions.numeric import money_in, ratio_half_up
from supplyops.plans.cleaning import clean_schema, finish_sales_orders, finish_shipments
from supplyops.sources.storage import scratch_path
from supplyops.sources.tables import replace_table
from supplyops.streaming.ingest import (
    BATCH,
    keyed_merge,
    raw_stream,
    read_partitioned,
    run_to_end,
    write_batch_partition,
)

CRORE = 7
#: What each batch adds to the two reports.
MONTHLY = StructType().add("order_month", "string").add("orders", "long").add("revenue", "decimal(38,2)")
REGIONAL = StructType().add("destination_region", "string").add("total", "long").add("delayed", "long")


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return (state_dir or scratch_path(spark, name)).rstrip("/")


def stream_clean_sales_orders(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep ``state_dir/clean_sales_orders`` current; returns the table after all rows arrived."""
    state = _state(spark, state_dir, "stream-sales")
    table = f"{state}/clean_sales_orders"
    run_to_end(raw_stream(spark, source_dir, "sales_orders", files_per_batch),
               keyed_merge(table, ["order_id"], finish_sales_orders), f"{state}/checkpoint")
    return read_partitioned(spark, table, clean_schema(spark, "sales_orders")).drop(BATCH)


def _monthly_delta(path: str):
    def on_new(fresh: DataFrame, batch_id: int) -> None:
        delta = (fresh.where(F.col("status") == "Delivered").groupBy("order_month")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")))
        write_batch_partition(delta, path, batch_id)
        replace_table(revenue_from_deltas(fresh.sparkSession, path), "supplyops.streamed_revenue_by_month", f"{path}-results")
    return on_new


def stream_revenue_by_month(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Delivered revenue per month, updated after each batch from the orders first seen in it."""
    state = _state(spark, state_dir, "stream-revenue")
    deltas = f"{state}/monthly_deltas"
    run_to_end(raw_stream(spark, source_dir, "sales_orders", files_per_batch),
               keyed_merge(f"{state}/clean_sales_orders", ["order_id"], finish_sales_orders,
                           on_new=_monthly_delta(deltas)), f"{state}/checkpoint")
    return revenue_from_deltas(spark, deltas)


def revenue_from_deltas(spark: SparkSession, deltas: str) -> DataFrame:
    d = read_partitioned(spark, deltas, MONTHLY)
    g = d.groupBy("order_month").agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").alias("_r"))
    return g.select("order_month", "orders", money_in("_r", CRORE).alias("revenue_cr")).orderBy("order_month")


def _region_delta(path: str):
    def on_new(fresh: DataFrame, batch_id: int) -> None:
        delta = fresh.groupBy("destination_region").agg(F.count(F.lit(1)).alias("total"),
                                                        F.sum("is_delayed").cast("long").alias("delayed"))
        write_batch_partition(delta, path, batch_id)
        replace_table(delay_from_deltas(fresh.sparkSession, path), "supplyops.streamed_delay_by_region", f"{path}-results")
    return on_new


def stream_shipment_delay_by_region(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Delay percentage per destination region, each shipment counted once as first seen."""
    state = _state(spark, state_dir, "stream-shipments")
    deltas = f"{state}/region_deltas"
    run_to_end(raw_stream(spark, source_dir, "shipments", files_per_batch),
               keyed_merge(f"{state}/clean_shipments", ["shipment_id"], finish_shipments,
                           on_new=_region_delta(deltas)), f"{state}/checkpoint")
    return delay_from_deltas(spark, deltas)


def delay_from_deltas(spark: SparkSession, deltas: str) -> DataFrame:
    d = read_partitioned(spark, deltas, REGIONAL)
    g = d.groupBy("destination_region").agg(F.sum("total").cast("long").alias("total"),
                                            F.sum("delayed").cast("long").alias("delayed"))
    return g.select("destination_region", "total", "delayed",
                    ratio_half_up(F.col("delayed") * 100, F.col("total"), 1).alias("delay_pct"))
