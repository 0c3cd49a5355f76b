"""Results that must hold at any size: wide quotients, ties, exact cut-offs and empty streams."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.functions.numeric import ratio_half_up
from supplyops.plans import inventory, sales, suppliers
from supplyops.sources.schemas import RAW_SCHEMAS
from supplyops.streaming.ingest import read_partitioned


def test_quotients_beyond_64_bits(spark):
    row = spark.range(1).select(
        ratio_half_up(F.lit(Decimal(10**24)), F.lit(Decimal(1000))).alias("wide"), ratio_half_up(F.lit(-5), F.lit(2)).alias("half"),
        ratio_half_up(F.lit(1), F.lit(0)).alias("none"), ratio_half_up(F.lit(57 * 100), F.lit(80), 1).alias("pct")).first()
    assert (row.wide, row.half, row.none, row.pct) == (1e21, -3.0, None, 71.3)


def test_cumulative_class_at_an_exact_cut_off(spark):
    stock = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "product_id long, warehouse_id long, quantity_on_hand long")
    products = spark.createDataFrame([(1, "a", Decimal("0.99"), 1), (2, "b", Decimal("0.11"), 1)],
                                     "product_id long, product_name string, unit_price decimal(18,2), category_id long")
    assert [r.abc_class for r in inventory.abc_classification_cumulative(stock, products).collect()] == ["A", "C"]


def test_equal_customers_fill_equal_buckets(spark):
    orders = spark.range(1000).select(F.col("id").alias("customer_id"), F.lit("Delivered").alias("status"),
                                      F.lit(Decimal("5.00")).cast("decimal(18,2)").alias("total_amount"))
    customers = spark.range(1000).select(F.col("id").alias("customer_id"), F.lit("c").alias("customer_name"))
    found = sales.approx_customer_quartiles(orders, customers)
    sizes = {r.customer_quartile: (r.n, r.low) for r in found.groupBy("customer_quartile").agg(F.count("*").alias("n"), F.min("customer_id").alias("low")).collect()}
    assert all(abs(n - 250) <= 10 and abs(low - 250 * (k - 1)) <= 10 for k, (n, low) in sizes.items()) and len(sizes) == 4
    assert sales.approx_customer_quartiles(orders.limit(0), customers).count() == 0


def test_on_time_trend(spark):
    sup = spark.createDataFrame([(1, "Good"), (2, None), (3, "Good")], "supplier_id long, profile string")
    rows = [(1, "2024-01", 0)] * 50 + [(3, "2024-01", 0)] * 7 + [(3, "2024-01", 1)] * 23 + [(2, "2024-02", 1), (9, "2024-01", 0), (1, "2024-03", 0)]
    found = suppliers.supplier_on_time_trend(sup, spark.createDataFrame(rows, "supplier_id long, order_month string, is_delayed int"))
    assert list(map(tuple, found.collect())) == [(None, "2024-02", 1, 0, 0.0), ("Good", "2024-01", 80, 57, 71.3), ("Good", "2024-03", 1, 1, 100.0)]


def test_streams_over_empty_tables(spark, tmp_path):
    for table in ("sales_orders", "shipments"):
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.streaming_clean_sales_orders, jobs.streaming_revenue_by_month, jobs.streaming_shipment_delay_by_region):
        assert job(spark, str(tmp_path)).count() == 0


def test_unreadable_stored_table_is_an_error(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_partitioned(spark, f"{tmp_path}/none", schema).count() == 0
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="Parquet|PARQUET|parquet"):
        read_partitioned(spark, f"{tmp_path}/table", schema).collect()
