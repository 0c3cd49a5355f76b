"""Whole sets of files under a stable name.

A job that writes several tables writes them to a new folder inside its output folder.
Only when all are complete is one row added to the record beside them, which makes
that folder the current version. Readers that start from the record see the earlier set
or the new one, never parts of both, and a run that stops halfway changes nothing for them.
Earlier versions stay until their owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")
RECORD = "number long, folder string"


def _record(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def finished_versions(spark: SparkSession, root: str) -> DataFrame:
    """``(number, folder)`` of every finished version under ``root``; the highest is the current one."""
    try:
        return spark.read.schema(RECORD).parquet(_record(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    last = finished_versions(spark, root).agg(F.max(F.struct("number", "folder")).alias("last")).first().last
    return (last.number, last.folder) if last else (0, None)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version under ``root``, or None if no version was ever finished."""
    folder = _latest(spark, root)[1]
    return folder and f"{root.rstrip('/')}/{folder}"


def write_version(spark: SparkSession, root: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder under ``root``, then make that folder the current version.

    Of runs that overlap, each finishes a version of its own and one of them becomes current.
    """
    folder = f"version-{uuid.uuid4().hex}"
    result = write(f"{root.rstrip('/')}/{folder}")
    spark.createDataFrame([(_latest(spark, root)[0] + 1, folder)], RECORD).coalesce(1).write.mode("append").parquet(_record(root))
    return result
