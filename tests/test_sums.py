"""Reports give the same from shared sums as from the rows themselves."""

import tempfile

import pytest
from pyspark.sql import functions as F

from supplyops import jobs
from supplyops.operators.sums import row_count, sums_by, value_count
from supplyops.plans import cleaning
from tests.helpers import data_dir, rows_of_spark


@pytest.mark.parametrize("none", [False, True])
def test_stored_reports_equal_reports_over_the_rows(spark, none):
    folder = tempfile.mkdtemp(prefix="sums-")
    for table, df in cleaning.load_clean(spark, data_dir("odd"), *cleaning.TABLE_ORDER).items():
        df.where(F.lit(not none)).write.parquet(f"{folder}/{table}")
    source = cleaning.CleanTables(folder)
    counted = {r.report: r.row_count for r in jobs.business_reports(spark, source).collect()}
    for report in jobs.BUSINESS_REPORTS:
        got, wanted = spark.table(f"supplyops.{report.__name__}"), report(spark, source)
        assert got.dtypes == wanted.dtypes, report
        assert rows_of_spark(got) == rows_of_spark(wanted), report
        assert got.count() == counted[report.__name__], report


def test_business_reports_read_each_table_a_few_times(spark, monkeypatch):
    reads = []
    read = cleaning.CleanTables.read
    monkeypatch.setattr(cleaning.CleanTables, "read", lambda self, spark, table: reads.append(table) or read(self, spark, table))
    jobs.business_reports(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="sums-"))
    assert {t: reads.count(t) for t in ("purchase_orders", "sales_orders", "shipments", "inventory", "sales_returns")} == {
        "purchase_orders": 4, "sales_orders": 4, "shipments": 2, "inventory": 6, "sales_returns": 3}


def test_sums_count_null_keys_and_values(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", None, None), (None, 1, 7), (None, None, None)], "k string, l int, v int")
    sums = sums_by(rows, ["k", "l"], ["v"])
    for df in (rows, sums):
        counted = df.groupBy("k").agg(row_count(df), value_count(df, "v"), F.sum("v")).collect()
        assert sorted(map(tuple, counted), key=repr) == [("a", 2, 1, 5), (None, 2, 1, 7)]
        assert df.where("k = 'b'").agg(row_count(df), value_count(df, "v")).first() == (0, 0)
