"""Clean tables handed on as CSV, and a profile of what a reader gets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from supplyops.sources.csv_files import write_csv
from supplyops.sources.versions import write_version

PROFILE = "table_name string, column_name string, data_type string, row_count long, null_count long, characters long"


def write_csv_tables(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str, parallel: int = 4) -> None:
    """Write ``tables`` as the current set of CSV files under ``output_dir``; ``CleanTables(output_dir, fmt="csv")`` reads them.

    The files are compressed with gzip, which most CSV readers open as they are: plain text takes several times the room.
    """
    def every(folder: str) -> None:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda item: write_csv(item[1], f"{folder}/{item[0]}", compression="gzip"), tables.items()))
    write_version(spark, output_dir, every)


def column_profile(tables: dict[str, DataFrame], parallel: int = 4) -> DataFrame:
    """Type, rows, nulls and (of text) characters of every column, from one pass over each table."""
    def one(item: tuple[str, DataFrame]) -> list[tuple]:
        name, df = item
        texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
        seen = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"n_{c}") for c in df.columns],
                      *[F.coalesce(F.sum(F.length(c)), F.lit(0)).alias(f"c_{c}") for c in texts]).first().asDict()
        return [(name, c, t, seen["_rows"], seen["_rows"] - seen[f"n_{c}"], seen.get(f"c_{c}")) for c, t in df.dtypes]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = [row for table in pool.map(one, tables.items()) for row in table]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, PROFILE)
