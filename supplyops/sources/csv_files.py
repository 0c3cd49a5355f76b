"""CSV files that give back exactly the table they were written from.

Plain CSV can't tell a null from an empty text, and a line break inside a value keeps a
file from being read in parallel. Text is therefore written with ``\\`` before special
characters, and a null as ``\\N``, as database loaders expect it: one row is one line.
Values are quoted where needed, with quotes doubled, and blanks at either end are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL = "\\N"
OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL, "emptyValue": "",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, StringType)]


def escaped(col: str) -> Column:
    text = F.replace(F.col(col), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescaped(col: str) -> Column:
    """Undo ``escaped``. Between doubled backslashes, every backslash belongs to a line break."""
    parts = F.transform(F.split(F.col(col), r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_csv(df: DataFrame, path: str, partition_by=(), compression: str = "none") -> None:
    """Write ``df`` to the new folder ``path``. Readers tell the ``compression`` (such as ``gzip``) from the file names."""
    texts = [c for c in _text_columns(df.schema) if c not in partition_by]
    # With one column an unquoted blank would be an empty line, which readers skip.
    written = OPTIONS | {"emptyValue": '""', "quoteAll": len(df.columns) == 1, "compression": compression}
    writer = df.withColumns({c: escaped(c) for c in texts}).write.mode("errorifexists").options(**written)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, with the columns and types of ``schema``; a value that doesn't fit fails the read."""
    read = spark.read.schema(schema).options(**OPTIONS, mode="FAILFAST", enforceSchema=False).csv(path)
    return read.withColumns({c: unescaped(c) for c in _text_columns(schema)})
