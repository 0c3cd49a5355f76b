"""Reading raw tables in arrival order and writing clean ones.

A raw table may be one file or a folder of files; "file order" is the order
rows arrived in, which decides which copy of a repeated key survives cleaning.
Each row therefore carries ``_seq``: the file path (files are named in arrival
order) and the row's position inside that file. Parquet exposes the position
as ``_metadata.row_index``; for CSV the split start and a per-partition
increasing id give the same order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from supplyops.operators.columns import parse_dates
from supplyops.sources.csv_files import read_csv, write_csv
from supplyops.sources.schemas import RAW_SCHEMAS

SEQ = "_seq"


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """A glob matching ``<dir>/<table>.<fmt>`` (one file) or the folder ``<dir>/<table>``.

    Brace alternation is resolved by the file system itself, so the same path
    works locally and on distributed stores without listing anything here.
    """
    return f"{source_dir.rstrip('/')}/{{{table}.{fmt},{table}}}"


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet",
             with_seq: bool = True) -> DataFrame:
    """Scan one raw table with its fixed schema; malformed values fail the read."""
    schema = RAW_SCHEMAS[table]
    path = table_path(source_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        seq = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.lit(0).cast("long").alias("block"),
                       F.col("_metadata.row_index").alias("row"))
    elif fmt == "csv":
        dates = [f.name for f in schema if f.dataType == DateType()]
        as_text = StructType([StructField(f.name, StringType()) if f.name in dates else f for f in schema])
        df = parse_dates(spark.read.schema(as_text)
                         .option("header", True).option("mode", "FAILFAST").option("escape", '"').option("nullValue", "")
                         .csv(path), dates)
        seq = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("row"))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if with_seq:
        df = df.select(*schema.fieldNames(), seq.alias(SEQ))
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Write ``df`` to the new folder ``path``, as Parquet or as CSV (see ``csv_files``).

    A folder that exists already is an error: nothing is ever deleted here.
    """
    if fmt == "csv":
        return write_csv(df, path, partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def replace_table(df: DataFrame, table: str, folder: str, bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Make ``df`` the whole content of the catalog table ``table`` (``database.name``) and return that table.

    The rows are written to a new folder under ``folder`` first, then the table is
    pointed at it. Readers see the old rows or the new ones, a run that stops halfway
    changes nothing, and the files of earlier versions stay until their owner clears them.
    Another session that has read the table before sees the new rows after ``REFRESH TABLE``.

    With ``bucket_by`` the rows are dealt by that column into ``buckets`` files (by default as
    many as a shuffle has partitions), so tables bucketed alike are joined on it without a
    shuffle. If columns or buckets differ from the earlier table's, its catalog entry is made
    anew. That is refused for a table whose files the catalog would delete with it.
    """
    spark = df.sparkSession
    database, name = table.split(".")
    version = uuid.uuid4().hex
    path = f"{folder.rstrip('/')}/{name}-{version}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    dealt = ""
    if bucket_by:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = f"CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {buckets} BUCKETS"
        written = f"{table}_{version}"
        (df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
         .option("path", path).format("parquet").saveAsTable(written))
        spark.sql(f"DROP TABLE {written}")  # the entry only: the files lie under a path of their own
    else:
        write_table(df, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    create = f"CREATE TABLE {table} ({columns}) USING parquet {dealt} LOCATION '{path}'"
    if not spark.catalog.tableExists(table):
        spark.sql(create)
    elif _same_form(spark, table, df, bucket_by, buckets):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} has other columns and owns its files; drop it before it is replaced")
        spark.sql(f"DROP TABLE {table}")
        spark.sql(create)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _same_form(spark: SparkSession, table: str, df: DataFrame, bucket_by: str | None, buckets: int | None) -> bool:
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    form = (about.get("Num Buckets"), about.get("Bucket Columns"))
    columns = [(f.name, f.dataType) for f in spark.table(table).schema]
    return columns == [(f.name, f.dataType) for f in df.schema] and form == ((str(buckets), f"[`{bucket_by}`]") if bucket_by else (None, None))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """A written table; CSV needs the ``schema`` it was written with."""
    return read_csv(spark, path, schema) if fmt == "csv" else spark.read.format(fmt).load(path)
