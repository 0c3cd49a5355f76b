"""Clean tables kept up to date as raw rows arrive in loads.

The first row of every key is stored as it arrived, in folders by a hash of its key. A
further load is compared with the keys in the folders it touches, and only rows with new
keys are added; nothing stored is read in full or written again. Fills and normalised
texts are applied when a table is read, as medians change with every load.

A load counts from the moment it is recorded, after its last table is stored. What a
stopped load left behind is never read, so the load can simply be delivered again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from supplyops.operators.dedupe import first_per_key
from supplyops.plans.cleaning import FINISHERS
from supplyops.sources.schemas import RAW_SCHEMAS, TABLE_KEYS, TABLE_ORDER
from supplyops.sources.storage import cut_lineage
from supplyops.sources.tables import SEQ
from supplyops.sources.versions import finished_versions, write_version

LOAD, BUCKET, ARRIVED = "_load", "_bucket", "_arrived"
#: Folders per table and load. More of them let a small load touch a smaller share of the keys.
BUCKETS = 16
REPORT = "table_name string, known_rows long, arrived long, added long, repeats long"


def _stored(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """Rows stored by finished loads."""
    schema = StructType([*RAW_SCHEMAS[table].fields, StructField(LOAD, StringType()), StructField(BUCKET, IntegerType())])
    finished = [r.folder for r in finished_versions(spark, state_dir).collect()]
    try:
        return spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/{table}").where(F.col(LOAD).isin(finished))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_rows(raw: DataFrame, stored: DataFrame, table: str, seen: Observation | None = None) -> DataFrame:
    """The first row of every key in ``raw`` that ``stored`` doesn't hold.

    Stored keys come before all arrivals in the order that decides the first row, so one shuffle
    finds repeats within the load and of earlier loads. The run that computes the rows also counts
    them for ``seen``, as ``added``, beside the ``known`` rows of ``stored``, which has each key once.
    """
    names = RAW_SCHEMAS[table].fieldNames()
    keys = list(TABLE_KEYS[table] or names)
    order = [SEQ] if SEQ in raw.columns else names
    rows = raw.select(*names, *[c for c in [SEQ] if c in raw.columns]).withColumn(ARRIVED, F.lit(True))
    known = stored.select(*keys).withColumn(ARRIVED, F.lit(False))
    first = first_per_key(rows.unionByName(known, allowMissingColumns=True), keys, [ARRIVED, *order])
    if seen:
        first = first.observe(seen, F.count_if(ARRIVED).alias("added"), F.count_if(~F.col(ARRIVED)).alias("known"))
    return first.where(ARRIVED).drop(ARRIVED)


def add_load(spark: SparkSession, raw: dict[str, DataFrame], state_dir: str, buckets: int = BUCKETS, parallel: int = 4) -> DataFrame:
    """Store the rows of one load whose keys are new, and count them per table.

    ``raw`` holds raw tables as the readers return them, of which the first row per key in
    arrival order counts. Loads must come one after the other, and ``buckets`` must stay the
    same for a ``state_dir``. Returns ``table_name, known_rows, arrived, added, repeats``.
    """
    def one(table: str, load: str) -> tuple:
        keys = list(TABLE_KEYS[table] or RAW_SCHEMAS[table].fieldNames())
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        touched = dict(map(tuple, raw[table].groupBy(bucket).count().collect()))
        stored = _stored(spark, state_dir, table)
        in_touched, seen = F.col(BUCKET).isin(list(touched)), Observation()
        fresh = cut_lineage(new_rows(raw[table], stored.where(in_touched), table, seen).withColumn(BUCKET, bucket), table)
        path = f"{state_dir.rstrip('/')}/{table}/{LOAD}={load}"
        fresh.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        counts = seen.get or {"added": 0, "known": 0}  # nothing is observed if the optimizer sees that there are no rows
        untouched = stored.where(~in_touched).count() if len(touched) < buckets else 0
        arrived = sum(touched.values())
        return table, counts["known"] + untouched, arrived, counts["added"], arrived - counts["added"]

    def every(folder: str) -> list[tuple]:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(lambda table: one(table, folder.rsplit("/", 1)[1]), [t for t in TABLE_ORDER if t in raw]))
    return spark.createDataFrame(write_version(spark, state_dir, every), REPORT)


def loaded_tables(spark: SparkSession, state_dir: str, *tables: str) -> dict[str, DataFrame]:
    """The clean tables over everything that has arrived, equal to those cleaned in one go."""
    return {t: FINISHERS[t](_stored(spark, state_dir, t).drop(LOAD, BUCKET)) for t in tables or TABLE_ORDER}
