"""Sums by key that stand in for the rows behind them.

A table of sums keeps the column names of the table it was made from: a measure holds the
sum of its values, ``_n_<measure>`` their number and ``_rows`` the number of rows. A report
that only counts rows and sums measures, and groups by no other columns than the keys, gives
the same from the sums as from the rows if it counts with ``row_count`` and ``value_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyops.sources.storage import cut_lineage

ROWS = "_rows"


def row_count(df: DataFrame) -> Column:
    """Aggregate: the number of rows, also of rows that ``df`` holds as sums."""
    return F.coalesce(F.sum(ROWS), F.lit(0)) if ROWS in df.columns else F.count(F.lit(1))


def value_count(df: DataFrame, measure: str) -> Column:
    """Aggregate: the number of non-null values of ``measure``, also of values that ``df`` holds as sums."""
    return F.coalesce(F.sum(f"_n_{measure}"), F.lit(0)) if ROWS in df.columns else F.count(measure)


def sums_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of ``measures`` for every combination of ``keys``, written once to the shared scratch space."""
    values = [c for m in measures for c in (F.sum(m).alias(m), F.count(m).alias(f"_n_{m}"))]
    return cut_lineage(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS), *values), "sums")
