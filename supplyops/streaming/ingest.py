"""Exactly-once merging of arriving raw rows into keyed clean tables.

Raw files are read as a stream in arrival order: the file source takes files
in the order they landed (modification time), and inside a batch rows are
ordered by file name and position, so files should be named in arrival order
as well. Each micro-batch is handled by ``foreachBatch``:

1. keep the first row of each key inside the batch (``_seq`` order);
2. drop keys already stored by *earlier* batches (anti-join against the
   stored keys of partitions ``_batch < b``), so the first arrival always wins;
3. clean the remaining rows and write them as partition ``_batch = b`` with
   dynamic partition overwrite.

A batch that is replayed after a stop rewrites exactly its own partition with
the same rows, so a restart neither loses nor repeats rows, and no row is ever
dropped for being late. Reports derived per batch (``on_new``) follow the same
rule: they write a delta partition for batch ``b`` and the report, the sum of the
deltas, replaces its catalog table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from supplyops.operators.dedupe import first_per_key
from supplyops.sources.schemas import RAW_SCHEMAS

BATCH = "_batch"
#: Files taken into one batch, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def raw_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a raw table as a stream, with ``_seq`` (file, row) attached for arrival order.

    ``<dir>/<table>.parquet`` is streamed as that single file; a folder
    ``<dir>/<table>/`` is streamed file by file as files land in it.
    """
    path = f"{source_dir.rstrip('/')}/{{{table}.parquet,{table}/*.parquet}}"
    df = (spark.readStream.schema(RAW_SCHEMAS[table])
          .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH).parquet(path))
    seq = F.struct(F.col("_metadata.file_path").alias("file"), F.lit(0).cast("long").alias("block"),
                   F.col("_metadata.row_index").alias("row"))
    return df.select(*RAW_SCHEMAS[table].fieldNames(), seq.alias("_seq"))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, without rows if no batch has written it yet; ``schema`` is that of its rows without ``_batch``.

    Only a missing folder means that there is no table. Any other failure is raised,
    as going on without the stored keys would store them twice.
    """
    schema = StructType([*schema.fields, StructField(BATCH, LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def keyed_merge(table_path: str, keys: Sequence[str], finish: Callable[[DataFrame], DataFrame],
                on_new: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` handler that inserts only unseen keys into the table at ``table_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = first_per_key(batch, list(keys))
        schema = finish(kept).schema
        # Only stored keys that arrive again matter; a batch's keys are few enough to be sent to where the table is read.
        earlier = (read_partitioned(spark, table_path, schema).where(F.col(BATCH) < batch_id).select(*keys)
                   .join(kept.select(*keys), list(keys), "left_semi"))
        write_batch_partition(finish(kept.join(earlier, list(keys), "left_anti")), table_path, batch_id)
        if on_new is not None:
            fresh = read_partitioned(spark, table_path, schema).where(F.col(BATCH) == batch_id).drop(BATCH)
            on_new(fresh, batch_id)

    return handle


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is recorded at ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
