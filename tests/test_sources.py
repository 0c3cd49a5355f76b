"""Raw readers and sinks: CSV with a fixed schema, failing on malformed values; NaN to NULL."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from supplyops.plans import cleaning
from supplyops.plans.refresh import nan_to_null
from supplyops.sources.tables import read_raw
from tests.helpers import data_dir, rows_of_spark


def _as_csv(table: str, source: str, target: str) -> None:
    frame = pq.read_table(os.path.join(source, f"{table}.parquet")).to_pandas()
    frame.to_csv(os.path.join(target, f"{table}.csv"), index=False, na_rep="")


@pytest.mark.parametrize("table", ["suppliers", "purchase_orders", "sales_returns"])
def test_csv_and_parquet_clean_to_the_same_rows(spark, table):
    src = data_dir("odd")
    target = tempfile.mkdtemp(prefix="csv-src-")
    _as_csv(table, src, target)
    from_csv = cleaning.clean_table(read_raw(spark, target, table, fmt="csv"), table)
    from_parquet = cleaning.clean_table(read_raw(spark, src, table), table)
    assert rows_of_spark(from_csv) == rows_of_spark(from_parquet)


def test_phone_stays_text(spark):
    target = tempfile.mkdtemp(prefix="csv-src-")
    with open(os.path.join(target, "suppliers.csv"), "w") as f:
        f.write("supplier_id,supplier_name,contact_email,phone,city,region,profile,avg_lead_time_days,"
                "delay_rate,return_rate,is_active\n")
        # Made-up supplier row for the test.
        f.write("1,Test Supplier,t@example.com,+0044123,Test City,north,poor,5.0,0.2,0.1,1\n")
    row = cleaning.clean_suppliers(read_raw(spark, target, "suppliers", fmt="csv")).first()
    assert row.phone == "+0044123"


def test_malformed_date_fails_the_read(spark):
    target = tempfile.mkdtemp(prefix="csv-src-")
    with open(os.path.join(target, "purchase_orders.csv"), "w") as f:
        f.write("po_id,supplier_id,warehouse_id,order_date,expected_delivery_date,actual_delivery_date,status,"
                "is_delayed,total_amount,payment_terms\n")
        f.write("1,1,1,2024-13-45,2024-01-11,,Pending,0,10.00,Net30\n")
    with pytest.raises(Exception):
        cleaning.clean_purchase_orders(read_raw(spark, target, "purchase_orders", fmt="csv")).collect()


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5)], "id long, x double")
    assert [r.x for r in nan_to_null(df).orderBy("id").collect()] == [None, 1.5]


@pytest.mark.parametrize("table", ["sales_orders", "categories"])
def test_a_folder_of_files_keeps_arrival_order_across_files(spark, table):
    src = data_dir("odd")
    target = tempfile.mkdtemp(prefix="folder-src-")
    folder = os.path.join(target, table)
    os.makedirs(folder)
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    step = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:05d}.parquet"))
    from_folder = cleaning.clean_table(read_raw(spark, target, table), table)
    from_file = cleaning.clean_table(read_raw(spark, src, table), table)
    assert rows_of_spark(from_folder) == rows_of_spark(from_file)
