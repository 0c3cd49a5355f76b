"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw tables it needs with their fixed schemas, cleans them
and runs one report, so its work grows with the tables. In place of the folder,
every report also takes ``CleanTables``, tables that are clean already.

Jobs that clean one table, build one chart dataset or score leave their result
behind as the catalog table ``supplyops.<name>``, which replaces the earlier one,
and return it. Whole jobs write several tables under one name, which readers find as
the current version of their folder. Outputs go to ``output_dir``, by default a folder
of the session's warehouse named after the job; running a job again replaces them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplyops.operators.sums import sums_by
from supplyops.plans import charts, inventory, logistics, procurement, returns, sales, scoring, suppliers
from supplyops.plans import cleaning, exchange, facts, matching, models, purchasing, quality, refresh, repeats, views
from supplyops.plans.recommendations import recommendations as _cards
from supplyops.sources.schemas import TABLE_KEYS, TABLE_ORDER
from supplyops.sources.storage import cut_lineage, warehouse_folder
from supplyops.sources.tables import read_raw, replace_table
from supplyops.streaming import reports as streaming


def _t(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    clean = cleaning.load_clean(spark, source_dir, *tables)
    return [clean[t] for t in tables]


def _store(df: DataFrame, name: str, output_dir: str | None, bucket_by: str | None = None) -> DataFrame:
    return replace_table(df, f"supplyops.{name}", output_dir or warehouse_folder(df.sparkSession), bucket_by)


def _folder(spark: SparkSession, name: str) -> str:
    return f"{warehouse_folder(spark)}/{name}"


PO, SUP, INV, PROD, WH, CAT = "purchase_orders", "suppliers", "inventory", "products", "warehouses", "categories"
SO, CUST, SHIP, RET, POI = "sales_orders", "customers", "shipments", "sales_returns", "purchase_order_items"


# Cleaning -------------------------------------------------------------------

def clean_categories(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_categories(read_raw(spark, source_dir, CAT)), CAT, output_dir)


def clean_products(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_products(read_raw(spark, source_dir, PROD)), PROD, output_dir)


def clean_suppliers(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_suppliers(read_raw(spark, source_dir, SUP)), SUP, output_dir)


def clean_warehouses(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_warehouses(read_raw(spark, source_dir, WH)), WH, output_dir)


def clean_customers(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_customers(read_raw(spark, source_dir, CUST)), CUST, output_dir)


def clean_purchase_orders(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_purchase_orders(read_raw(spark, source_dir, PO)), PO, output_dir)


def clean_purchase_order_items(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_purchase_order_items(read_raw(spark, source_dir, POI)), POI, output_dir)


def approx_unit_cost_median(spark, source_dir):
    return cleaning.finish_purchase_order_items(cleaning.arrived_rows(spark, source_dir, POI), approx=True)


def clean_inventory(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_inventory(read_raw(spark, source_dir, INV)), INV, output_dir)


def clean_sales_orders(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_sales_orders(read_raw(spark, source_dir, SO)), SO, output_dir)


def clean_shipments(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_shipments(read_raw(spark, source_dir, SHIP)), SHIP, output_dir)


def clean_returns(spark, source_dir, output_dir=None):
    return _store(cleaning.clean_returns(read_raw(spark, source_dir, RET)), RET, output_dir)


def clean_tables(spark, source_dir, output_dir=None):
    return cleaning.clean_tables(spark, source_dir, output_dir or _folder(spark, "clean"))


# Procurement ----------------------------------------------------------------

def procurement_by_year(spark, source_dir):
    return procurement.procurement_by_year(*_t(spark, source_dir, PO))


def procurement_by_month(spark, source_dir):
    return procurement.procurement_by_month(*_t(spark, source_dir, PO))


def top_purchase_orders(spark, source_dir):
    return procurement.top_purchase_orders(*_t(spark, source_dir, PO))


def procurement_by_terms(spark, source_dir):
    return procurement.procurement_by_terms(*_t(spark, source_dir, PO))


def procurement_running_total(spark, source_dir):
    return procurement.procurement_running_total(*_t(spark, source_dir, PO))


def order_totals_from_lines(spark, source_dir):
    return procurement.order_totals_from_lines(*_t(spark, source_dir, POI))


def po_total_mismatches(spark, source_dir):
    return procurement.po_total_mismatches(*_t(spark, source_dir, PO, POI))


def purchase_orders_as_of(spark, source_dir, as_of="2024-12-31"):
    return procurement.purchase_orders_as_of(*_t(spark, source_dir, PO), as_of=as_of)


# Suppliers ------------------------------------------------------------------

def supplier_delay_rates(spark, source_dir):
    return suppliers.supplier_delay_rates(*_t(spark, source_dir, SUP, PO))


def top_suppliers_by_spend(spark, source_dir):
    return suppliers.top_suppliers_by_spend(*_t(spark, source_dir, SUP, PO))


def supplier_performance_score(spark, source_dir):
    return suppliers.supplier_performance_score(*_t(spark, source_dir, SUP, PO))


def high_delay_suppliers(spark, source_dir):
    return suppliers.high_delay_suppliers(*_t(spark, source_dir, SUP, PO))


def supplier_delay_rank(spark, source_dir):
    return suppliers.supplier_delay_rank(*_t(spark, source_dir, SUP, PO))


def supplier_monthly_spend(spark, source_dir):
    return suppliers.supplier_monthly_spend(*_t(spark, source_dir, SUP, PO))


def delay_by_profile(spark, source_dir):
    return suppliers.delay_by_profile(*_t(spark, source_dir, SUP, PO))


def supplier_on_time_trend(spark, source_dir):
    return suppliers.supplier_on_time_trend(*_t(spark, source_dir, SUP, PO))


def supplier_risk_tiers(spark, source_dir):
    return suppliers.supplier_risk_tiers(*_t(spark, source_dir, SUP, PO))


def slow_suppliers(spark, source_dir):
    return suppliers.slow_suppliers(*_t(spark, source_dir, SUP, PO))


def duplicate_suppliers(spark, source_dir):
    return matching.duplicate_suppliers(*_t(spark, source_dir, SUP))


# Inventory ------------------------------------------------------------------

def stock_status_summary(spark, source_dir):
    return inventory.stock_status_summary(*_t(spark, source_dir, INV))


def stockouts(spark, source_dir):
    return inventory.stockouts(*_t(spark, source_dir, INV, PROD, WH))


def below_reorder_point(spark, source_dir):
    return inventory.below_reorder_point(*_t(spark, source_dir, INV, PROD, WH))


def warehouse_utilization(spark, source_dir):
    return inventory.warehouse_utilization(*_t(spark, source_dir, INV, WH))


def inventory_value_by_warehouse(spark, source_dir):
    return inventory.inventory_value_by_warehouse(*_t(spark, source_dir, INV, PROD, WH))


def inventory_value_by_category(spark, source_dir):
    return inventory.inventory_value_by_category(*_t(spark, source_dir, INV, PROD, CAT))


def overstocked(spark, source_dir):
    return inventory.overstocked(*_t(spark, source_dir, INV, PROD))


def abc_classification(spark, source_dir):
    return inventory.abc_classification(*_t(spark, source_dir, INV, PROD))


def abc_classification_cumulative(spark, source_dir):
    return inventory.abc_classification_cumulative(*_t(spark, source_dir, INV, PROD))


def warehouse_health(spark, source_dir):
    return inventory.warehouse_health(*_t(spark, source_dir, WH, INV))


def inventory_age(spark, source_dir, as_of="2024-12-31"):
    return inventory.inventory_age(*_t(spark, source_dir, INV), as_of=as_of)


# Sales ----------------------------------------------------------------------

def revenue_by_month(spark, source_dir):
    return sales.revenue_by_month(*_t(spark, source_dir, SO))


def revenue_by_region(spark, source_dir):
    return sales.revenue_by_region(*_t(spark, source_dir, SO))


def top_products(spark, source_dir):
    return sales.top_products(*_t(spark, source_dir, SO, PROD))


def sales_by_customer_type(spark, source_dir):
    return sales.sales_by_customer_type(*_t(spark, source_dir, SO, CUST))


def revenue_running_total(spark, source_dir):
    return sales.revenue_running_total(*_t(spark, source_dir, SO))


def revenue_yoy(spark, source_dir):
    return sales.revenue_yoy(*_t(spark, source_dir, SO))


def top_customers(spark, source_dir):
    return sales.top_customers(*_t(spark, source_dir, SO, CUST))


def product_rank_in_category(spark, source_dir):
    return sales.product_rank_in_category(*_t(spark, source_dir, SO, PROD, CAT))


def revenue_mom_growth(spark, source_dir):
    return sales.revenue_mom_growth(*_t(spark, source_dir, SO))


def customer_quartiles(spark, source_dir):
    return sales.customer_quartiles(*_t(spark, source_dir, SO, CUST))


def approx_customer_quartiles(spark, source_dir):
    return sales.approx_customer_quartiles(*_t(spark, source_dir, SO, CUST))


def warehouse_procurement_vs_sales(spark, source_dir):
    return sales.warehouse_procurement_vs_sales(*_t(spark, source_dir, WH, PO, SO))


def warehouse_procurement_vs_sales_totals(spark, source_dir):
    return sales.warehouse_procurement_vs_sales_totals(*_t(spark, source_dir, WH, PO, SO))


def product_margin(spark, source_dir):
    lines = cleaning.arrived_rows(spark, source_dir, POI)
    orders, prod = _t(spark, source_dir, SO, PROD)
    return sales.product_margin(orders, lines, prod)


def sample_delivered_orders(spark, source_dir, fraction=0.07, seed=42):
    return sales.sample_delivered_orders(*_t(spark, source_dir, SO), fraction=fraction, seed=seed)


# Logistics ------------------------------------------------------------------

def shipment_summary(spark, source_dir):
    return logistics.shipment_summary(*_t(spark, source_dir, SHIP))


def delay_by_partner(spark, source_dir):
    return logistics.delay_by_partner(*_t(spark, source_dir, SHIP))


def delay_by_region(spark, source_dir):
    return logistics.delay_by_region(*_t(spark, source_dir, SHIP))


def delay_severity_share(spark, source_dir):
    return logistics.delay_severity_share(*_t(spark, source_dir, SHIP))


def shipments_by_month(spark, source_dir):
    return logistics.shipments_by_month(*_t(spark, source_dir, SHIP))


def delay_by_vehicle(spark, source_dir):
    return logistics.delay_by_vehicle(*_t(spark, source_dir, SHIP))


def carrier_lane_delay(spark, source_dir):
    return logistics.carrier_lane_delay(*_t(spark, source_dir, SHIP))


def partner_delay_rank(spark, source_dir):
    return logistics.partner_delay_rank(*_t(spark, source_dir, SHIP))


# Returns --------------------------------------------------------------------

def return_rate(spark, source_dir):
    return returns.return_rate(*_t(spark, source_dir, SO, RET))


def returns_by_reason(spark, source_dir):
    return returns.returns_by_reason(*_t(spark, source_dir, RET))


def most_returned_products(spark, source_dir):
    return returns.most_returned_products(*_t(spark, source_dir, RET, PROD))


def returns_by_month(spark, source_dir):
    return returns.returns_by_month(*_t(spark, source_dir, RET))


def returns_by_supplier(spark, source_dir):
    main_suppliers = cleaning.arrived_rows(spark, source_dir, "product_suppliers")
    orders, returned, sup = _t(spark, source_dir, SO, RET, SUP)
    return returns.returns_by_supplier(orders, returned, main_suppliers, sup)


# Charts ---------------------------------------------------------------------

def chart_monthly_procurement(spark, source_dir, output_dir=None):
    return _store(charts.chart_monthly_procurement(*_t(spark, source_dir, PO)).coalesce(1), "chart_monthly_procurement", output_dir)


def chart_delay_by_profile(spark, source_dir, output_dir=None):
    return _store(charts.chart_delay_by_profile(*_t(spark, source_dir, PO, SUP)).coalesce(1), "chart_delay_by_profile", output_dir)


def chart_warehouse_utilization(spark, source_dir, output_dir=None):
    return _store(charts.chart_warehouse_utilization(*_t(spark, source_dir, INV, WH)).coalesce(1), "chart_warehouse_utilization", output_dir)


def chart_category_spend(spark, source_dir, output_dir=None):
    return _store(charts.chart_category_spend(*_t(spark, source_dir, POI, PROD, CAT)).coalesce(1), "chart_category_spend", output_dir)


def chart_stock_status(spark, source_dir, output_dir=None):
    return _store(charts.chart_stock_status(*_t(spark, source_dir, INV)).coalesce(1), "chart_stock_status", output_dir)


def chart_region_delay(spark, source_dir, output_dir=None):
    return _store(charts.chart_region_delay(*_t(spark, source_dir, SHIP)).coalesce(1), "chart_region_delay", output_dir)


def chart_monthly_revenue(spark, source_dir, output_dir=None):
    return _store(charts.chart_monthly_revenue(*_t(spark, source_dir, SO)).coalesce(1), "chart_monthly_revenue", output_dir)


def chart_top_suppliers(spark, source_dir, output_dir=None):
    return _store(charts.chart_top_suppliers(*_t(spark, source_dir, PO, SUP)).coalesce(1), "chart_top_suppliers", output_dir)


def chart_return_reasons(spark, source_dir, output_dir=None):
    return _store(charts.chart_return_reasons(*_t(spark, source_dir, RET)).coalesce(1), "chart_return_reasons", output_dir)


def chart_delay_severity(spark, source_dir, output_dir=None):
    return _store(charts.chart_delay_severity(*_t(spark, source_dir, SHIP)).coalesce(1), "chart_delay_severity", output_dir)


def chart_datasets(spark, source_dir, output_dir=None):
    tables = cleaning.load_clean(spark, source_dir, PO, SUP, INV, WH, POI, PROD, CAT, SO, SHIP, RET, store=True)
    return refresh.write_chart_datasets(spark, tables, output_dir or _folder(spark, "charts"))


# Scoring --------------------------------------------------------------------

def vendor_risk_scores(spark, source_dir, output_dir=None):
    scores = scoring.vendor_risk_scores(*_t(spark, source_dir, SUP, PO))
    return scoring.riskiest_first(_store(scores, "vendor_risk_scores", output_dir))


def vendor_risk_summary(spark, source_dir):
    return scoring.vendor_risk_summary(scoring.vendor_risk_scores(*_t(spark, source_dir, SUP, PO)))


def reorder_predictions(spark, source_dir, output_dir=None):
    predictions = scoring.reorder_predictions(*_t(spark, source_dir, INV, PROD, WH, PO))
    return scoring.soonest_first(_store(predictions, "reorder_predictions", output_dir))


def reorder_summary(spark, source_dir):
    return scoring.reorder_summary(scoring.reorder_predictions(*_t(spark, source_dir, INV, PROD, WH, PO)))


def recommendations(spark, source_dir, output_dir=None):
    t = cleaning.load_clean(spark, source_dir, SUP, PO, INV, PROD, WH, SHIP, SO, RET)
    scores = scoring.vendor_risk_scores(t[SUP], t[PO])
    predictions = scoring.reorder_predictions(t[INV], t[PROD], t[WH], t[PO])
    cards = _cards(scores, predictions, t[INV], t[WH], t[SHIP], t[SO], t[RET])
    return _store(cards.coalesce(1), "recommendations", output_dir)


def predictive_models(spark, source_dir, output_dir=None):
    tables = cleaning.load_clean(spark, source_dir, SUP, PO, INV, PROD, WH, SO, SHIP, RET, store=True)
    return refresh.write_predictive_outputs(spark, tables, output_dir or _folder(spark, "predictive"))


# Purchasing -----------------------------------------------------------------

def purchase_proposals(spark, source_dir, output_dir=None):
    """Draft purchase orders; their lines stay in ``supplyops.purchase_proposal_lines``."""
    main = cleaning.arrived_rows(spark, source_dir, "product_suppliers")
    inv, prod, wh, po, sup = _t(spark, source_dir, INV, PROD, WH, PO, SUP)
    lines = _store(purchasing.proposal_lines(inv, prod, wh, po, main), "purchase_proposal_lines", output_dir)
    return _store(purchasing.purchase_proposals(lines, sup), "purchase_proposals", output_dir)


def inventory_position(spark, source_dir, as_of="2024-12-31"):
    return purchasing.inventory_position(*_t(spark, source_dir, INV, PO, POI), as_of=as_of)


def backup_suppliers(spark, source_dir):
    main = cleaning.arrived_rows(spark, source_dir, "product_suppliers")
    return purchasing.backup_suppliers(main, *_t(spark, source_dir, SUP, PO, POI))


def stock_transfers(spark, source_dir, output_dir=None):
    return _store(purchasing.stock_transfers(*_t(spark, source_dir, INV, WH)), "stock_transfers", output_dir)


def line_cost_check(spark, source_dir, output_dir=None):
    """Suspicious costs per product; the lines themselves are set aside in ``supplyops.suspicious_lines``."""
    lines = cleaning.arrived_rows(spark, source_dir, POI)
    costs = cut_lineage(purchasing.line_costs(lines), "costs")
    _store(purchasing.suspicious_lines(lines, costs), "suspicious_lines", output_dir)
    return purchasing.line_cost_check(costs)


# Dashboard tables and exchange ----------------------------------------------

def order_facts(spark, source_dir, output_dir=None):
    """One row per sales order with its deliveries and returns.

    The three tables behind it are stored bucketed by order as ``supplyops.<table>_by_order``,
    so this and any later join on ``order_id`` needs no shuffle.
    """
    by_order = [_store(df, f"{table}_by_order", output_dir, bucket_by="order_id")
                for table, df in zip((SO, SHIP, RET), _t(spark, source_dir, SO, SHIP, RET))]
    return _store(facts.order_facts(*by_order), "order_facts", output_dir)


def operations_overview(spark, source_dir, output_dir=None):
    return _store(facts.operations_overview(*_t(spark, source_dir, PO, SO, SHIP, RET, WH)), "operations_overview", output_dir)


def clean_csv_exchange(spark, source_dir, output_dir=None):
    """Hand the clean tables on as CSV (gzip) and profile every column as a reader gets it."""
    folder = output_dir or _folder(spark, "csv")
    exchange.write_csv_tables(spark, cleaning.load_clean(spark, source_dir, *TABLE_ORDER), folder)
    return exchange.column_profile(cleaning.load_clean(spark, cleaning.CleanTables(folder, fmt="csv"), *TABLE_ORDER))


# Quality and publishing -----------------------------------------------------

def referential_integrity_report(spark, source_dir):
    # Only key columns are checked and cleaning keeps keys as they are, so the
    # deduplicated rows stand in for the clean tables without their fills.
    if isinstance(source_dir, cleaning.CleanTables):
        return quality.referential_integrity_report(cleaning.load_clean(spark, source_dir, *TABLE_ORDER))
    kept = {t: cleaning.arrived_rows(spark, source_dir, t) for t in TABLE_ORDER}
    return quality.referential_integrity_report(kept)


def conflicting_repeats(spark, source_dir, output_dir=None):
    """Count, per column, the repeated rows that differ from the row cleaning keeps.

    Repeats that differ anywhere are set aside in ``supplyops.conflicts_<table>``, beside the kept row.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS supplyops")

    def one(table: str) -> DataFrame:
        found = cut_lineage(repeats.repeats_with_kept(read_raw(spark, source_dir, table), TABLE_KEYS[table]), "repeats")
        _store(found.where("NOT row <=> kept"), f"conflicts_{table}", output_dir)
        return repeats.changed_columns(found, table, TABLE_KEYS[table])

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.union, pool.map(one, [t for t in TABLE_ORDER if TABLE_KEYS[t]]))


def publish_clean_tables(spark, source_dir, database="supplyops", location=None):
    tables = cleaning.load_clean(spark, source_dir, *TABLE_ORDER)
    return refresh.publish_tables(spark, tables, database=database, location=location)


def full_refresh(spark, source_dir, output_dir=None, database="supplyops_refresh"):
    return refresh.full_refresh(spark, source_dir, output_dir or _folder(spark, "refresh"), database=database)


BUSINESS_REPORTS = (
    procurement_by_year, procurement_by_month, top_purchase_orders, procurement_by_terms, procurement_running_total,
    supplier_delay_rates, top_suppliers_by_spend, supplier_performance_score, high_delay_suppliers, supplier_delay_rank,
    supplier_monthly_spend, delay_by_profile, stock_status_summary, stockouts, below_reorder_point, warehouse_utilization,
    inventory_value_by_warehouse, inventory_value_by_category, overstocked, abc_classification, revenue_by_month,
    revenue_by_region, top_products, sales_by_customer_type, revenue_running_total, revenue_yoy, top_customers,
    shipment_summary, delay_by_partner, delay_by_region, delay_severity_share, shipments_by_month, delay_by_vehicle,
    partner_delay_rank, return_rate, returns_by_reason, most_returned_products, returns_by_month, supplier_risk_tiers,
    warehouse_health, product_rank_in_category, revenue_mom_growth, customer_quartiles, slow_suppliers,
    warehouse_procurement_vs_sales,
)


#: Sums that several reports share: the table, the keys, the measures and the reports that group by some of the keys.
SHARED_SUMS = (
    (PO, ("supplier_id",), ("is_delayed", "lead_days", "delay_days", "total_amount"),
     (supplier_delay_rates, top_suppliers_by_spend, supplier_performance_score, high_delay_suppliers,
      supplier_delay_rank, delay_by_profile, supplier_risk_tiers, slow_suppliers)),
    (PO, ("order_year", "order_month", "payment_terms", "warehouse_id"), ("total_amount",),
     (procurement_by_year, procurement_by_month, procurement_running_total, procurement_by_terms, warehouse_procurement_vs_sales)),
    (SO, ("customer_id", "status"), ("total_amount",), (sales_by_customer_type, top_customers, customer_quartiles)),
    (SO, ("product_id", "status"), ("total_amount",), (top_products, product_rank_in_category)),
    (SO, ("order_year", "order_month", "region", "warehouse_id", "status"), ("total_amount",),
     (revenue_by_month, revenue_by_region, revenue_running_total, revenue_yoy, revenue_mom_growth, warehouse_procurement_vs_sales)),
    (SHIP, ("shipment_partner", "destination_region", "vehicle_type", "delay_severity"), ("is_delayed", "transit_days"),
     (shipment_summary, delay_by_partner, delay_by_region, delay_severity_share, delay_by_vehicle, partner_delay_rank)),
    (INV, ("product_id",), ("quantity_on_hand",), (inventory_value_by_category, abc_classification)),
    (INV, ("warehouse_id", "stock_status"), ("quantity_on_hand", "reorder_flag"),
     (stock_status_summary, warehouse_utilization, warehouse_health)),
    (RET, ("return_reason", "return_month"), ("refund_amount",), (returns_by_reason, returns_by_month)),
)


def report_sources(spark, source):
    """For every business report the tables it reads: those of ``source``, with shared sums in place of rows where they do."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        sums = list(pool.map(lambda shared: sums_by(*_t(spark, source, shared[0]), *shared[1:3]), SHARED_SUMS))
    return {report: cleaning.SummedTables(**vars(source), sums={s[0]: df for s, df in zip(SHARED_SUMS, sums) if report in s[3]})
            for report in BUSINESS_REPORTS}


def business_reports(spark, source_dir, output_dir=None):
    """Store every business report as ``supplyops.<report>`` and list how many rows each has.

    Raw tables are cleaned once, before the first report; ``CleanTables`` are read as they are.
    Reports that add up the same table share its sums, so a table is read a few times, not once per report.
    """
    source = source_dir
    if not isinstance(source, cleaning.CleanTables):
        clean_tables(spark, source_dir)
        source = cleaning.CleanTables(_folder(spark, "clean"))
    spark.sql("CREATE DATABASE IF NOT EXISTS supplyops")
    sources = report_sources(spark, source.pinned(spark))

    def one(report) -> tuple[str, int]:
        seen = Observation()
        _store(report(spark, sources[report]).observe(seen, F.count(F.lit(1)).alias("n")), report.__name__, output_dir)
        return report.__name__, (seen.get or {"n": 0})["n"]  # nothing is observed if the optimizer sees that there are no rows

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame(list(pool.map(one, BUSINESS_REPORTS)), "report string, row_count bigint")


def report_views(spark, source_dir, database="supplyops", views_database="supplyops_reports"):
    """Publish the clean tables and offer every business report as the view ``<views_database>.<report>``.

    Returns type, rows and nulls of every column as read through the views.
    """
    publish_clean_tables(spark, source_dir, database)
    modules = (procurement, suppliers, inventory, sales, logistics, returns)
    names = [report.__name__ for report in BUSINESS_REPORTS]
    statements = {name: next(getattr(m, f"{name.upper()}_SQL") for m in modules if hasattr(m, f"{name.upper()}_SQL")) for name in names}
    views.store_views(spark, statements, database, views_database)
    profile = exchange.column_profile({name: spark.table(f"{views_database}.{name}") for name in names})
    return profile.drop("characters").withColumnRenamed("table_name", "report")


# Streaming ------------------------------------------------------------------

def streaming_clean_sales_orders(spark, source_dir, state_dir=None):
    return streaming.stream_clean_sales_orders(spark, source_dir, state_dir)


def streaming_revenue_by_month(spark, source_dir, state_dir=None):
    return streaming.stream_revenue_by_month(spark, source_dir, state_dir)


def streaming_shipment_delay_by_region(spark, source_dir, state_dir=None):
    return streaming.stream_shipment_delay_by_region(spark, source_dir, state_dir)


# Learned models -------------------------------------------------------------

def po_delay_classifier(spark, source_dir):
    return models.po_delay_classifier(*_t(spark, source_dir, PO, SUP))


def shipment_delay_classifier(spark, source_dir):
    return models.shipment_delay_classifier(*_t(spark, source_dir, SHIP))


def sku_demand_forecast(spark, source_dir):
    return models.sku_demand_forecast(*_t(spark, source_dir, SO, INV))


def sku_demand_backtest(spark, source_dir):
    return models.demand_backtest(*_t(spark, source_dir, SO, INV))


def stock_cover_vs_demand(spark, source_dir):
    return models.stock_cover_vs_demand(*_t(spark, source_dir, SO, INV, PO))
