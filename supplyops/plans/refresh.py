"""End-to-end jobs: publish clean tables, score, build chart datasets, full refresh.

The full refresh cleans the raw tables once and writes them; every later step
reads those written tables, so the expensive deduplication happens once per
run and each step's lineage starts from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from supplyops.plans import charts, scoring
from supplyops.plans.cleaning import CleanTables, clean_tables, load_clean
from supplyops.plans.quality import referential_integrity_report
from supplyops.plans.recommendations import recommendations
from supplyops.sources.schemas import REFERENCES, TABLE_ORDER
from supplyops.sources.storage import warehouse_folder
from supplyops.sources.tables import read_table, replace_table, write_table
from supplyops.sources.versions import write_version


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL, as a SQL table expects."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def load_levels(names) -> list[list[str]]:
    """Tables grouped so that every table comes after the tables it references."""
    names = set(names)
    # Only parents that are loaded in the same run must come first.
    parents = {t: {p for c, _, p, _ in REFERENCES if c == t and p != t and p in names} for t in names}
    levels, done = [], set()
    while len(done) < len(parents):
        ready = [t for t in TABLE_ORDER if t in parents and t not in done and parents[t] <= done]
        if not ready:
            raise ValueError("circular references between tables")
        levels.append(ready)
        done.update(ready)
    return levels


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "supplyops",
                   location: str | None = None, parallel: int = 4) -> DataFrame:
    """Replace each catalog table ``database.<name>`` in full, parents before children.

    Tables are loaded level by level (a table's parents are complete before it
    starts); tables of one level are written concurrently. Returns
    ``table_name, rows_loaded``. Nothing is filtered and references are not
    enforced. Rerunning after a stop rewrites every table completely. The files go
    to new folders under ``location``, by default in the warehouse.
    """

    def load(name: str) -> tuple[str, int]:
        seen = Observation()
        rows = nan_to_null(tables[name]).observe(seen, F.count(F.lit(1)).alias("n"))
        replace_table(rows, f"{database}.{name}", location or warehouse_folder(spark))
        return name, (seen.get or {"n": 0})["n"]  # nothing is observed if the optimizer sees that there are no rows

    loaded = {}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for level in load_levels(list(tables)):
            loaded.update(pool.map(load, level))
    rows = [(t, loaded[t]) for t in TABLE_ORDER if t in loaded]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Make each table addressable by name in ``spark.sql`` as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def write_predictive_outputs(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write vendor risk scores (highest score first) and reorder predictions (fewest days
    first), then the action cards computed from those written outputs, and return the cards.

    Reading the scores and predictions back means the cards use exactly the rows
    that were written, and neither is computed twice. The three outputs become the
    current version under ``output_dir`` together.
    """
    return write_version(spark, output_dir, lambda folder: _predictive_outputs(spark, tables, folder))


def _predictive_outputs(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    t = tables
    first = {
        "vendor_risk_scores": scoring.vendor_risk_scores(t["suppliers"], t["purchase_orders"]),
        "reorder_predictions": scoring.reorder_predictions(t["inventory"], t["products"], t["warehouses"],
                                                           t["purchase_orders"]),
    }

    def one(item: tuple[str, DataFrame]) -> None:
        name, df = item
        write_table(df, f"{output_dir}/{name}")

    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        list(pool.map(one, first.items()))
    scores = read_table(spark, f"{output_dir}/vendor_risk_scores")
    predictions = read_table(spark, f"{output_dir}/reorder_predictions")
    cards = recommendations(scores, predictions, t["inventory"], t["warehouses"], t["shipments"],
                            t["sales_orders"], t["sales_returns"])
    write_table(cards.coalesce(1), f"{output_dir}/recommendations")
    return read_table(spark, f"{output_dir}/recommendations").orderBy(
        F.expr("CASE area WHEN 'Supplier Management' THEN 1 WHEN 'Inventory Management' THEN 2 "
               "WHEN 'Warehouse Operations' THEN 3 WHEN 'Logistics' THEN 4 ELSE 5 END"))


def chart_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    t = tables
    return {
        "chart_monthly_procurement": charts.chart_monthly_procurement(t["purchase_orders"]),
        "chart_delay_by_profile": charts.chart_delay_by_profile(t["purchase_orders"], t["suppliers"]),
        "chart_warehouse_utilization": charts.chart_warehouse_utilization(t["inventory"], t["warehouses"]),
        "chart_category_spend": charts.chart_category_spend(t["purchase_order_items"], t["products"],
                                                            t["categories"]),
        "chart_stock_status": charts.chart_stock_status(t["inventory"]),
        "chart_region_delay": charts.chart_region_delay(t["shipments"]),
        "chart_monthly_revenue": charts.chart_monthly_revenue(t["sales_orders"]),
        "chart_top_suppliers": charts.chart_top_suppliers(t["purchase_orders"], t["suppliers"]),
        "chart_return_reasons": charts.chart_return_reasons(t["sales_returns"]),
        "chart_delay_severity": charts.chart_delay_severity(t["shipments"]),
    }


def write_chart_datasets(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str,
                         parallel: int = 4) -> DataFrame:
    """Write the ten chart datasets (each a small aggregate, one file); returns ``dataset, rows``.

    They become the current version under ``output_dir`` together.
    """

    def one(name: str, df: DataFrame, folder: str) -> tuple[str, int]:
        write_table(df.coalesce(1), f"{folder}/{name}")
        return name, read_table(spark, f"{folder}/{name}").count()

    def every(folder: str) -> list[tuple[str, int]]:
        # The datasets are independent: their Spark jobs are submitted concurrently.
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(lambda item: one(*item, folder), chart_frames(tables).items()))
    written = write_version(spark, output_dir, every)
    return spark.createDataFrame(written, "dataset string, rows bigint")


def full_refresh(spark: SparkSession, source_dir: str, output_dir: str, database: str = "supplyops",
                 fmt: str = "parquet") -> DataFrame:
    """Clean, validate references, publish, score and build charts, in that order.

    Returns one row per step output: ``step, name, rows``. Each step replaces its earlier
    output under ``output_dir`` as a whole, so the job can be run again, also after a stop.
    """
    clean_dir = f"{output_dir}/clean"
    audit = clean_tables(spark, source_dir, clean_dir, fmt=fmt)
    tables = load_clean(spark, CleanTables(clean_dir), *TABLE_ORDER)
    integrity = referential_integrity_report(tables)
    write_version(spark, f"{output_dir}/referential_integrity", lambda folder: write_table(integrity.coalesce(1), folder))
    published = publish_tables(spark, tables, database=database, location=f"{output_dir}/catalog")
    catalog = {t: spark.table(f"{database}.{t}") for t in TABLE_ORDER}
    cards = write_predictive_outputs(spark, catalog, f"{output_dir}/predictive")
    charted = write_chart_datasets(spark, catalog, f"{output_dir}/charts")
    steps = (audit.select(F.lit("clean").alias("step"), F.col("table_name").alias("name"),
                          F.col("rows_after").alias("rows"))
             .unionByName(published.select(F.lit("publish").alias("step"), F.col("table_name").alias("name"),
                                           F.col("rows_loaded").alias("rows")))
             .unionByName(spark.createDataFrame([("predictive", "recommendations", cards.count())],
                                                "step string, name string, rows bigint"))
             .unionByName(charted.select(F.lit("charts").alias("step"), F.col("dataset").alias("name"),
                                         F.col("rows"))))
    return steps
