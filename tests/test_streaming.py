"""Streaming jobs equal their batch reports, also across a stop and restart.

The raw table is split into several files (in arrival order) in a scratch
folder so that the stream sees several batches.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from supplyops import jobs
from supplyops.plans import cleaning, logistics, sales
from supplyops.streaming import reports
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_spark


def _split(table: str, source: str, parts: int) -> tuple[str, list[str]]:
    """Write ``table`` as ``parts`` files named in arrival order; returns the staging folder and file names."""
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:05d}.parquet"
        pq.write_table(data.slice(i * step, step), os.path.join(staging, name))
        names.append(name)
    return staging, names


_CLOCK = [1_700_000_000]


def _land(staging: str, names: list[str], target_dir: str, table: str) -> None:
    """Copy files into the watched folder one second apart, as files landing one after another."""
    folder = os.path.join(target_dir, table)
    os.makedirs(folder, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(staging, n), os.path.join(folder, n))
        _CLOCK[0] += 1
        os.utime(os.path.join(folder, n), (_CLOCK[0], _CLOCK[0]))


def test_single_file_stream_matches_the_batch_tables(spark):
    src = data_dir("odd")
    con = duck(src)
    assert_same_rows(jobs.streaming_clean_sales_orders(spark, src), con, cleaning.CLEAN_SALES_ORDERS_SQL)
    assert_same_rows(jobs.streaming_revenue_by_month(spark, src), con, sales.REVENUE_BY_MONTH_SQL)
    assert_same_rows(jobs.streaming_shipment_delay_by_region(spark, src), con, logistics.DELAY_BY_REGION_SQL)


def test_restart_after_a_stop_neither_loses_nor_repeats(spark):
    src = data_dir("odd")
    con = duck(src)
    staging, names = _split("sales_orders", src, 6)
    arriving = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    _land(staging, names[:2], arriving, "sales_orders")
    reports.stream_revenue_by_month(spark, arriving, state, files_per_batch=1)
    _land(staging, names[2:], arriving, "sales_orders")
    final = reports.stream_revenue_by_month(spark, arriving, state, files_per_batch=2)
    assert_same_rows(final, con, sales.REVENUE_BY_MONTH_SQL)
    assert_same_rows(spark.table("supplyops.streamed_revenue_by_month"), con, sales.REVENUE_BY_MONTH_SQL)
    table = spark.read.parquet(os.path.join(state, "clean_sales_orders")).drop("_batch")
    assert_same_rows(table, con, cleaning.CLEAN_SALES_ORDERS_SQL)
    again = reports.stream_revenue_by_month(spark, arriving, state, files_per_batch=2)
    assert rows_of_spark(again) == rows_of_spark(final)


def test_shipments_in_small_batches(spark):
    src = data_dir("odd")
    staging, names = _split("shipments", src, 4)
    arriving = tempfile.mkdtemp(prefix="stream-src-")
    _land(staging, names, arriving, "shipments")
    got = reports.stream_shipment_delay_by_region(spark, arriving, tempfile.mkdtemp(), files_per_batch=1)
    assert_same_rows(got, duck(src), logistics.DELAY_BY_REGION_SQL)
