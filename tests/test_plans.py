"""Plan checks: reports stay JVM-side and read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from supplyops import jobs
from supplyops.plans import cleaning, sales
from supplyops.plans.refresh import register_views
from supplyops.plans.views import over_published_tables
from tests.helpers import data_dir, rows_of_spark

REPORTS = ["supplier_delay_rates", "customer_quartiles", "product_rank_in_category", "abc_classification_cumulative",
           "warehouse_procurement_vs_sales", "recommendations", "referential_integrity_report", "clean_products",
           "sample_delivered_orders", "return_rate", "chart_category_spend"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_month(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("customer_id" not in s and "region" not in s for s in schemas)


def test_fan_out_is_never_materialised(spark):
    plan = _plan(jobs.warehouse_procurement_vs_sales(spark, data_dir("sf0.001")))
    joins = [line for line in plan.splitlines() if "Join" in line and "(" in line and line.strip()[0] in "+:-"]
    assert not any("Cartesian" in j or "NestedLoop" in j for j in joins)


def test_statement_joins_sums_instead_of_orders(spark):
    """Joining purchases and sales of a warehouse row by row would give every combination of them."""
    for table in ("warehouses", "purchase_orders", "sales_orders"):
        cleaning.load_clean(spark, data_dir("sf0.001"), table)[table].createOrReplaceTempView(f"fan_out_{table}")
    statement = over_published_tables(sales.WAREHOUSE_PROCUREMENT_VS_SALES_SQL, "x").replace("x.", "fan_out_")
    plan = spark.sql(statement)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Aggregate [warehouse_id" in line and "sum(total_amount" in line for line in plan) == 2


def test_views_make_clean_tables_addressable_in_sql(spark):
    tables = cleaning.load_clean(spark, data_dir("sf0.001"), "purchase_orders", "suppliers")
    register_views(tables, prefix="clean_")
    via_sql = spark.sql("SELECT supplier_id, count(*) AS n FROM clean_purchase_orders "
                        "JOIN clean_suppliers USING (supplier_id) GROUP BY supplier_id")
    direct = (tables["purchase_orders"].join(tables["suppliers"], "supplier_id").groupBy("supplier_id").count())
    assert rows_of_spark(via_sql) == rows_of_spark(direct)
