"""Shared folders: scratch space for intermediate tables, the warehouse for outputs.

Lineage is cut with a table written to the folder the cluster names in
``spark.checkpoint.dir``; the setting is read from the session, so what was
written survives the loss of any executor. Only a session with a local master
and no such setting (a laptop or a test) gets a private temporary folder; on a
cluster the setting is required. Outputs that are meant to last go to the
warehouse folder instead, as scratch space may be cleared at any time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="supplyops-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` written once to the shared scratch space and read back, without its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_folder(spark: SparkSession) -> str:
    """Where outputs go that are given no folder: the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/supplyops"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/supplyops/{name}-{uuid.uuid4().hex}"
