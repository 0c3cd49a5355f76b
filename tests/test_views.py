"""Stored views show what the reports give, and follow the published tables."""

import tempfile

from supplyops import jobs
from supplyops.plans import refresh
from supplyops.sources.tables import replace_table
from tests.helpers import data_dir, rows_of_spark

COMPARED = (jobs.supplier_performance_score, jobs.supplier_monthly_spend, jobs.abc_classification, jobs.warehouse_health, jobs.revenue_mom_growth,
            jobs.customer_quartiles, jobs.shipments_by_month, jobs.return_rate, jobs.warehouse_procurement_vs_sales, jobs.product_rank_in_category)


def test_views_equal_reports_and_follow_the_tables(spark):
    source = data_dir("sf0.001")
    profile = jobs.report_views(spark, source, "supplyops_views_test", "supplyops_views_test_reports")
    seen = {}
    for r in profile.collect():
        seen.setdefault(r.report, []).append(r)
    assert len(seen) == 45
    session = spark.newSession()
    for report in COMPARED:
        view, wanted = session.table(f"supplyops_views_test_reports.{report.__name__}"), report(spark, source)
        assert view.dtypes == wanted.dtypes == [(r.column_name, r.data_type) for r in seen[report.__name__]]
        assert rows_of_spark(view) == rows_of_spark(wanted)
    orders = refresh.nan_to_null(jobs.clean_sales_orders(spark, source)).where("order_year = 2023")
    replace_table(orders, "supplyops_views_test.sales_orders", tempfile.mkdtemp(prefix="views-"))
    assert [r.order_year for r in spark.table("supplyops_views_test_reports.revenue_yoy").collect()] == [2023]
