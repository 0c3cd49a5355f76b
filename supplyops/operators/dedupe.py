"""Deduplication in arrival order.

``first_per_key`` keeps the earliest row of each key, ordered by the ``_seq``
column that the readers attach (file, then position in the file). It is a
``row_number() == 1`` filter, which Catalyst plans as a ``WindowGroupLimit``:
rows are shuffled once on the key and each task keeps one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.sources.tables import SEQ


def _order_columns(df: DataFrame, order_by: Sequence[str] | None):
    if order_by:
        return [F.col(c) for c in order_by]
    if SEQ in df.columns:
        return [F.col(SEQ)]
    return [F.col(c) for c in df.columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None,
                  keep_seq: bool = False) -> DataFrame:
    """Keep the first row of every (single or composite) key in arrival order."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order_columns(df, order_by))
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if not keep_seq and SEQ in out.columns:
        out = out.drop(SEQ)
    return out


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (``_seq`` ignored), keeping the first arrival."""
    cols = [c for c in df.columns if c != SEQ]
    if SEQ not in df.columns:
        return df.distinct()
    return first_per_key(df, cols)
