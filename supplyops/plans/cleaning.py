"""Cleaning of the eleven raw ERP tables.

Every cleaner keeps the first row of each key in arrival order, then fills,
normalises and derives columns in one fused projection. Missing values that
are filled with a median use an exact, distributed median of the kept rows.
``load_clean`` returns the clean tables; ``clean_tables`` writes them and
returns a per-table audit of rows, repairs and duplicates.

Each cleaner has a DuckDB statement of the same rules (``CLEAN_SQL``) that the
tests use as an independent statement of what the clean table holds.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyops.functions import features as ft
from supplyops.functions.text import sql_strip, sql_strip_title
from supplyops.operators.columns import add_calendar, fill_constants, normalize_text
from supplyops.operators.dedupe import dedupe_rows, first_per_key
from supplyops.operators.impute import approx_median, exact_median, fill_with
from supplyops.sources.schemas import RAW_SCHEMAS, TABLE_KEYS, TABLE_ORDER
from supplyops.sources.storage import cut_lineage
from supplyops.sources.tables import SEQ, read_raw, read_table, write_table
from supplyops.sources.versions import current_version, write_version

PRICE = "decimal(19,3)"
LINE_TOTAL = "decimal(38,3)"

# Fixed fills.
DEFAULT_REORDER_POINT = 100
DEFAULT_IS_ACTIVE = 1
DEFAULT_DELAY_RATE = 0.20
DEFAULT_RETURN_RATE = 0.05
DEFAULT_PAYMENT_TERMS = "Net30"
DEFAULT_QUANTITY_ORDERED = 1
#: Tables with a column whose missing values get its median.
MEDIAN_FILLED = ("products", "suppliers", "purchase_order_items")


def _first(raw: DataFrame, table: str) -> DataFrame:
    keys = TABLE_KEYS[table]
    raw = raw.select(*[c for c in raw.columns if c == SEQ or c in RAW_SCHEMAS[table].fieldNames()])
    if not keys:
        return dedupe_rows(raw)
    return first_per_key(raw, keys)


def finish_categories(kept: DataFrame) -> DataFrame:
    """Strip and title-case the name; ids may keep two rows."""
    return normalize_text(kept, {"category_name": "title"})


def finish_products(kept: DataFrame, approx: bool = False) -> DataFrame:
    median = (approx_median if approx else exact_median)(kept, "unit_price")
    filled = fill_constants(fill_with(kept, "unit_price", median, out_type=PRICE),
                            {"reorder_point": DEFAULT_REORDER_POINT, "is_active": DEFAULT_IS_ACTIVE})
    return (normalize_text(filled, {"product_name": "title", "unit": "upper", "velocity": "lower"})
            .withColumn("price_band", ft.price_band("unit_price")))


def finish_suppliers(kept: DataFrame) -> DataFrame:
    filled = fill_constants(fill_with(kept, "avg_lead_time_days", exact_median(kept, "avg_lead_time_days"), out_type="double"),
                            {"delay_rate": DEFAULT_DELAY_RATE, "return_rate": DEFAULT_RETURN_RATE})
    return (normalize_text(filled, {"supplier_name": "strip", "region": "title", "profile": "lower"})
            .withColumn("supplier_tier", ft.supplier_tier("profile"))
            .withColumn("high_risk_flag", ft.high_risk_flag("delay_rate", "return_rate")))


def finish_warehouses(kept: DataFrame) -> DataFrame:
    return normalize_text(kept, {"warehouse_name": "strip", "region": "title"})


def finish_customers(kept: DataFrame) -> DataFrame:
    return normalize_text(kept, {"customer_name": "strip", "region": "title", "customer_type": "title"})


def finish_purchase_orders(kept: DataFrame) -> DataFrame:
    dated = (normalize_text(fill_constants(kept, {"payment_terms": DEFAULT_PAYMENT_TERMS}), {"status": "title"})
             .withColumn("lead_days", ft.lead_days("order_date", "expected_delivery_date", "actual_delivery_date"))
             .withColumn("delay_days", ft.po_delay_days("expected_delivery_date", "actual_delivery_date")))
    return add_calendar(dated, "order_date", "order").withColumn("delay_band", ft.delay_band("delay_days"))


def finish_purchase_order_items(kept: DataFrame, approx: bool = False) -> DataFrame:
    """Missing cost gets the median cost, missing quantity 1; the line total is recomputed."""
    median = (approx_median if approx else exact_median)(kept, "unit_cost")
    filled = fill_constants(fill_with(kept, "unit_cost", median, out_type=PRICE), {"quantity_ordered": DEFAULT_QUANTITY_ORDERED})
    return filled.withColumn("line_total", (F.col("unit_cost") * F.col("quantity_ordered")).cast(LINE_TOTAL))


def finish_inventory(kept: DataFrame) -> DataFrame:
    filled = fill_constants(kept, {"quantity_on_hand": 0, "reorder_point": DEFAULT_REORDER_POINT})
    return (filled.withColumn("stock_status", ft.stock_status("quantity_on_hand", "reorder_point"))
            .withColumn("avg_daily_usage", ft.avg_daily_usage("reorder_point"))
            .withColumn("days_of_stock_left", ft.days_of_stock_left("quantity_on_hand", "avg_daily_usage"))
            .withColumn("reorder_flag", ft.reorder_flag("quantity_on_hand", "reorder_point")))


def finish_sales_orders(kept: DataFrame) -> DataFrame:
    filled = normalize_text(fill_constants(kept, {"total_amount": 0}), {"status": "title", "region": "title"})
    return add_calendar(filled, "order_date", "order").withColumn("revenue_band", ft.revenue_band("total_amount"))


def finish_shipments(kept: DataFrame) -> DataFrame:
    return (normalize_text(kept, {"shipment_partner": "strip", "destination_region": "title", "vehicle_type": "title"})
            .withColumn("delay_days", ft.shipment_delay_days("expected_delivery_date", "actual_delivery_date"))
            .withColumn("delay_severity", ft.delay_severity("delay_days")))


def finish_returns(kept: DataFrame) -> DataFrame:
    filled = normalize_text(fill_constants(kept, {"refund_amount": 0}), {"return_reason": "title", "status": "title"})
    return add_calendar(filled, "return_date", "return", ("month", "year"))


FINISHERS = {
    "categories": finish_categories,
    "warehouses": finish_warehouses,
    "products": finish_products,
    "suppliers": finish_suppliers,
    "customers": finish_customers,
    "purchase_orders": finish_purchase_orders,
    "purchase_order_items": finish_purchase_order_items,
    "inventory": finish_inventory,
    "sales_orders": finish_sales_orders,
    "shipments": finish_shipments,
    "sales_returns": finish_returns,
}


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    """Deduplicate a raw table by its key in arrival order, then fill, normalise and derive."""
    return FINISHERS[table](_first(raw, table))


def clean_categories(raw: DataFrame) -> DataFrame:
    """Drop rows repeated in every column, then strip and title-case category names."""
    return clean_table(raw, "categories")


def clean_products(raw: DataFrame, approx: bool = False) -> DataFrame:
    """First row per product; fill price (median), reorder point and active flag; add the price band."""
    return finish_products(_first(raw, "products"), approx=approx)


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """First row per supplier; fill lead time (median) and rates; add tier and high-risk flag."""
    return clean_table(raw, "suppliers")


def clean_warehouses(raw: DataFrame) -> DataFrame:
    """First row per warehouse; strip names, title-case regions; nothing is filled."""
    return clean_table(raw, "warehouses")


def clean_customers(raw: DataFrame) -> DataFrame:
    """First row per customer; strip names, title-case region and customer type."""
    return clean_table(raw, "customers")


def clean_purchase_orders(raw: DataFrame) -> DataFrame:
    """First row per order; lead and delay days, calendar labels, delay band, default terms."""
    return clean_table(raw, "purchase_orders")


def clean_purchase_order_items(raw: DataFrame, approx: bool = False) -> DataFrame:
    """First row per line; fill cost (median) and quantity; recompute the line total."""
    return finish_purchase_order_items(_first(raw, "purchase_order_items"), approx=approx)


def clean_inventory(raw: DataFrame) -> DataFrame:
    """First row per product and warehouse; fill quantities; stock status, usage, days left, flag."""
    return clean_table(raw, "inventory")


def clean_sales_orders(raw: DataFrame) -> DataFrame:
    """First row per order; fill amount; normalise status and region; calendar and revenue band."""
    return clean_table(raw, "sales_orders")


def clean_shipments(raw: DataFrame) -> DataFrame:
    """First row per shipment; days late and severity; normalise carrier, region and vehicle."""
    return clean_table(raw, "shipments")


def clean_returns(raw: DataFrame) -> DataFrame:
    """First row per return; fill refunds; normalise reason and status; return month and year."""
    return clean_table(raw, "sales_returns")


def kept_rows(raw: DataFrame, table: str) -> DataFrame:
    """The rows cleaning keeps (first per key), before any fill or normalisation.

    Keys are never changed by cleaning, so checks that read only key columns
    can run on these rows and skip the fills (and their median passes).
    """
    return _first(raw, table)


def clean_schema(spark: SparkSession, table: str) -> StructType:
    """Columns and types of a clean table."""
    return clean_table(spark.createDataFrame([], RAW_SCHEMAS[table]), table).schema


@dataclass(frozen=True)
class CleanTables:
    """Tables that are clean already: those of a ``folder`` (in format ``fmt``) or of a catalog ``database``.

    ``folder`` is the output folder of ``clean_tables``, or one that holds the tables
    themselves. ``raw_folder`` names the raw tables behind them, for the few reports that
    need rows as they arrived.
    """

    folder: str | None = None
    database: str | None = None
    fmt: str = "parquet"
    raw_folder: str | None = None

    def pinned(self, spark: SparkSession) -> CleanTables:
        """The same tables fixed to the current version, so that all reads see one set."""
        current = None if self.database else current_version(spark, self.folder)
        return replace(self, folder=current) if current else self

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.database:
            return spark.table(f"{self.database}.{table}")
        return read_table(spark, f"{self.folder.rstrip('/')}/{table}", self.fmt, clean_schema(spark, table))


@dataclass(frozen=True)
class SummedTables(CleanTables):
    """Clean tables of which some are replaced by ``sums`` (see ``operators.sums``)."""

    sums: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.sums[table] if table in self.sums else super().read(spark, table)


def arrived_rows(spark: SparkSession, source: str | CleanTables, table: str) -> DataFrame:
    """The rows cleaning keeps of a raw table, without its fills and normalised texts."""
    if isinstance(source, CleanTables):
        if not source.raw_folder:
            raise ValueError(f"this needs {table} as it arrived: name the raw tables in CleanTables(raw_folder=...)")
        source = source.raw_folder
    return kept_rows(read_raw(spark, source, table), table)


def load_clean(spark: SparkSession, source: str | CleanTables, *tables: str, fmt: str = "parquet",
               store: bool = False) -> dict[str, DataFrame]:
    """The clean versions of ``tables``, from a folder of raw tables or from tables that are clean already.

    With ``store`` each raw table is cleaned once, now, and read from scratch space
    afterwards: for jobs that use a table for several outputs.
    """
    if isinstance(source, CleanTables):
        source = source.pinned(spark)
        return {t: source.read(spark, t) for t in tables}
    clean = {t: clean_table(read_raw(spark, source, t, fmt), t) for t in tables}
    if not store:
        return clean
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(clean, pool.map(cut_lineage, clean.values(), clean)))


def _null_cells(table: str) -> F.Column:
    """Null cells of the raw columns that the audit counts for one kept row."""
    if table == "categories":
        return F.lit(0).cast("long")
    if table == "purchase_orders":
        return F.col("actual_delivery_date").isNull().cast("long")
    cells = [F.col(c).isNull().cast("long") for c in RAW_SCHEMAS[table].fieldNames()]
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    return total


def clean_tables(spark: SparkSession, source_dir: str, output_dir: str, fmt: str = "parquet",
                 tables=TABLE_ORDER, parallel: int = 4, partition_by: dict | None = None) -> DataFrame:
    """Write every clean table as the current version under ``output_dir`` and return the cleaning audit.

    ``CleanTables(output_dir)`` reads them. Earlier versions are replaced all at once, when
    the last table is complete; after a stop, running again gives the same complete set.

    Columns: table_name, rows_before, rows_after, nulls_fixed, dups_removed.
    ``nulls_fixed`` counts null cells in the raw columns of the kept rows,
    before any fill (only missing delivery dates for purchase orders, always 0
    for categories). ``partition_by`` maps a table to the columns to partition its files by (for example
    ``{"sales_orders": ["order_year"]}``) so later filters prune whole folders;
    partition columns then come last when the table is read back.
    """
    def one(table: str, folder: str) -> tuple:
        raw = read_raw(spark, source_dir, table, fmt)
        kept = _first(raw, table)
        audit = (F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_null_cells(table)), F.lit(0)).alias("nulls"))

        def write(rows: DataFrame) -> None:
            write_table(FINISHERS[table](rows), f"{folder}/{table}", partition_by=(partition_by or {}).get(table, ()))
        if table in MEDIAN_FILLED:  # the median needs the kept rows too, so they are found once and held
            kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                stats = kept.agg(*audit).first().asDict()
                write(kept)
            finally:
                kept.unpersist()
        else:
            seen = Observation()
            write(kept.observe(seen, *audit))
            stats = seen.get or {"n": 0, "nulls": 0}  # nothing is observed if the optimizer sees that there are no rows
        before = raw.count()
        return (table, before, stats["n"], stats["nulls"], before - stats["n"])

    def every(folder: str) -> list[tuple]:
        # The tables are independent: their Spark jobs are submitted concurrently.
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            return list(pool.map(lambda table: one(table, folder), tables))
    report = write_version(spark, output_dir, every)
    schema = "table_name string, rows_before bigint, rows_after bigint, nulls_fixed bigint, dups_removed bigint"
    return spark.createDataFrame(report, schema)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over the raw tables registered under their names.
# ---------------------------------------------------------------------------

def first_rows_sql(table: str) -> str:
    """The raw table's first row per key, in arrival order."""
    keys = TABLE_KEYS[table] or tuple(RAW_SCHEMAS[table].fieldNames())
    cols = ", ".join(RAW_SCHEMAS[table].fieldNames())
    part = ", ".join(keys)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY _seq) AS _rn "
            f"FROM (SELECT *, row_number() OVER () AS _seq FROM {table})) WHERE _rn = 1")


def _sql_title(c: str) -> str:
    return sql_strip_title(c)


def _sql_band(expr: str, edges, labels) -> str:
    parts = []
    for i, label in enumerate(labels):
        cond = f"{expr} > {edges[i]}"
        if i + 1 < len(edges):
            cond += f" AND {expr} <= {edges[i + 1]}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


def _sql_median_fill(table: str, col: str, cast: str) -> str:
    return (f"CAST(coalesce(CAST({col} AS {cast}), (SELECT CAST(median({col}) AS {cast}) "
            f"FROM kept_{table})) AS {cast})")


CLEAN_SQL: dict[str, str] = {
    "categories": f"SELECT category_id, {_sql_title('category_name')} AS category_name FROM kept_categories",
    "warehouses": (f"SELECT warehouse_id, {sql_strip('warehouse_name')} AS warehouse_name, "
                   f"{_sql_title('region')} AS region, city, capacity_units, manager, is_active "
                   "FROM kept_warehouses"),
    "products": (
        "SELECT product_id, {name} AS product_name, category_id, upper({unit}) AS unit, p AS unit_price, "
        "coalesce(reorder_point, 100) AS reorder_point, lower({vel}) AS velocity, "
        "CAST(coalesce(is_active, 1) AS INTEGER) AS is_active, {band} AS price_band "
        "FROM (SELECT *, {fill} AS p FROM kept_products)"
    ).format(name=_sql_title("product_name"), unit=sql_strip("unit"), vel=sql_strip("velocity"),
             band=_sql_band("p", ft.PRICE_BAND_EDGES, ft.PRICE_BAND_LABELS),
             fill=_sql_median_fill("products", "unit_price", PRICE)),
    "suppliers": (
        "SELECT supplier_id, {name} AS supplier_name, contact_email, phone, city, {region} AS region, "
        "prof AS profile, CAST(coalesce(avg_lead_time_days, (SELECT median(avg_lead_time_days) "
        "FROM kept_suppliers)) AS DOUBLE) AS avg_lead_time_days, dr AS delay_rate, rr AS return_rate, "
        "is_active, CASE prof WHEN 'reliable' THEN 'Tier 1' WHEN 'average' THEN 'Tier 2' "
        "WHEN 'poor' THEN 'Tier 3' END AS supplier_tier, "
        "CAST(CASE WHEN dr > 0.30 OR rr > 0.10 THEN 1 ELSE 0 END AS INTEGER) AS high_risk_flag "
        "FROM (SELECT *, lower({prof}) AS prof, coalesce(delay_rate, 0.20) AS dr, "
        "coalesce(return_rate, 0.05) AS rr FROM kept_suppliers)"
    ).format(name=sql_strip("supplier_name"), region=_sql_title("region"), prof=sql_strip("profile")),
    "customers": (f"SELECT customer_id, {sql_strip('customer_name')} AS customer_name, contact_person, email, "
                  f"phone, city, {_sql_title('region')} AS region, {_sql_title('customer_type')} AS customer_type "
                  "FROM kept_customers"),
    "purchase_orders": (
        "SELECT po_id, supplier_id, warehouse_id, order_date, expected_delivery_date, actual_delivery_date, "
        "{status} AS status, is_delayed, total_amount, coalesce(payment_terms, 'Net30') AS payment_terms, "
        "CAST(coalesce(actual_delivery_date - order_date, expected_delivery_date - order_date) AS INTEGER) "
        "AS lead_days, dd AS delay_days, strftime(order_date, '%Y-%m') AS order_month, "
        "CAST(year(order_date) AS INTEGER) AS order_year, 'Q' || quarter(order_date) AS order_quarter, "
        "CASE WHEN dd <= 0 THEN 'No Delay' WHEN dd <= 3 THEN '1–3 Days' WHEN dd <= 7 THEN '4–7 Days' "
        "WHEN dd <= 15 THEN '8–15 Days' ELSE '15+ Days' END AS delay_band "
        "FROM (SELECT *, CAST(CASE WHEN actual_delivery_date - expected_delivery_date > 0 "
        "THEN actual_delivery_date - expected_delivery_date ELSE 0 END AS INTEGER) AS dd "
        "FROM kept_purchase_orders)"
    ).format(status=_sql_title("status")),
    "purchase_order_items": (
        "SELECT poi_id, po_id, product_id, q AS quantity_ordered, c AS unit_cost, "
        "CAST(c * q AS DECIMAL(38,3)) AS line_total FROM (SELECT *, coalesce(quantity_ordered, 1) AS q, "
        "{fill} AS c FROM kept_purchase_order_items)"
    ).format(fill=_sql_median_fill("purchase_order_items", "unit_cost", PRICE)),
    "inventory": (
        "SELECT inventory_id, product_id, warehouse_id, q AS quantity_on_hand, rp AS reorder_point, "
        "last_updated, inventory_age_days, CASE WHEN q = 0 THEN 'Stock-Out' WHEN q < rp THEN 'Low Stock' "
        "WHEN q > rp * 5 THEN 'Overstock' ELSE 'Healthy' END AS stock_status, u AS avg_daily_usage, "
        "CAST(round_even(q / u, 0) AS INTEGER) AS days_of_stock_left, "
        "CAST(CASE WHEN q <= rp THEN 1 ELSE 0 END AS INTEGER) AS reorder_flag "
        "FROM (SELECT *, CASE WHEN rp / 30.0 < 1.0 THEN 1.0 ELSE rp / 30.0 END AS u FROM "
        "(SELECT *, coalesce(quantity_on_hand, 0) AS q, coalesce(reorder_point, 100) AS rp "
        "FROM kept_inventory))"
    ),
    "sales_orders": (
        "SELECT order_id, customer_id, product_id, warehouse_id, order_date, quantity, unit_price, "
        "amt AS total_amount, {status} AS status, {region} AS region, strftime(order_date, '%Y-%m') AS "
        "order_month, CAST(year(order_date) AS INTEGER) AS order_year, 'Q' || quarter(order_date) AS "
        "order_quarter, {band} AS revenue_band FROM (SELECT *, coalesce(total_amount, 0) AS amt "
        "FROM kept_sales_orders)"
    ).format(status=_sql_title("status"), region=_sql_title("region"),
             band=_sql_band("amt", ft.REVENUE_BAND_EDGES, ft.REVENUE_BAND_LABELS)),
    "shipments": (
        "SELECT shipment_id, order_id, warehouse_id, {partner} AS shipment_partner, ship_date, "
        "expected_delivery_date, actual_delivery_date, is_delayed, transit_days, {region} AS "
        "destination_region, shipment_status, {vehicle} AS vehicle_type, dd AS delay_days, "
        "CASE WHEN dd = 0 THEN 'On Time' WHEN dd <= 3 THEN 'Minor Delay' WHEN dd <= 7 THEN "
        "'Moderate Delay' ELSE 'Severe Delay' END AS delay_severity FROM (SELECT *, "
        "CAST(CASE WHEN actual_delivery_date - expected_delivery_date < 0 THEN 0 ELSE "
        "actual_delivery_date - expected_delivery_date END AS INTEGER) AS dd FROM kept_shipments)"
    ).format(partner=sql_strip("shipment_partner"), region=_sql_title("destination_region"),
             vehicle=_sql_title("vehicle_type")),
    "sales_returns": (
        "SELECT return_id, order_id, product_id, return_date, quantity_returned, {reason} AS return_reason, "
        "coalesce(refund_amount, 0) AS refund_amount, {status} AS status, strftime(return_date, '%Y-%m') "
        "AS return_month, CAST(year(return_date) AS INTEGER) AS return_year FROM kept_sales_returns"
    ).format(reason=_sql_title("return_reason"), status=_sql_title("status")),
}


def with_clean_sql(tables, body: str) -> str:
    """Prefix ``body`` with CTEs ``clean_<table>`` for each raw table named."""
    ctes = []
    for t in tables:
        ctes.append(f"kept_{t} AS ({first_rows_sql(t)})")
        ctes.append(f"clean_{t} AS ({CLEAN_SQL[t]})")
    return "WITH " + ",\n".join(ctes) + "\n" + body


def clean_table_sql(table: str) -> str:
    return with_clean_sql([table], f"SELECT * FROM clean_{table}")


CLEAN_CATEGORIES_SQL = clean_table_sql("categories")
CLEAN_PRODUCTS_SQL = clean_table_sql("products")
CLEAN_SUPPLIERS_SQL = clean_table_sql("suppliers")
CLEAN_WAREHOUSES_SQL = clean_table_sql("warehouses")
CLEAN_CUSTOMERS_SQL = clean_table_sql("customers")
CLEAN_PURCHASE_ORDERS_SQL = clean_table_sql("purchase_orders")
CLEAN_PURCHASE_ORDER_ITEMS_SQL = clean_table_sql("purchase_order_items")
CLEAN_INVENTORY_SQL = clean_table_sql("inventory")
CLEAN_SALES_ORDERS_SQL = clean_table_sql("sales_orders")
CLEAN_SHIPMENTS_SQL = clean_table_sql("shipments")
CLEAN_RETURNS_SQL = clean_table_sql("sales_returns")


def _sql_nulls(table: str) -> str:
    if table == "categories":
        return "0"
    if table == "purchase_orders":
        return "CAST(actual_delivery_date IS NULL AS BIGINT)"
    return " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in RAW_SCHEMAS[table].fieldNames())


CLEAN_TABLES_AUDIT_SQL = "WITH " + ",\n".join(f"kept_{t} AS ({first_rows_sql(t)})" for t in TABLE_ORDER) + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_before, count(*) AS rows_after, "
        f"CAST(coalesce(sum({_sql_nulls(t)}), 0) AS BIGINT) AS nulls_fixed, "
        f"(SELECT count(*) FROM {t}) - count(*) AS dups_removed FROM kept_{t}"
        for t in TABLE_ORDER)
