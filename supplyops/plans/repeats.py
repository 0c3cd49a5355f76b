"""What cleaning throws away: later rows of a key that carry other values than the first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.operators.ordering import null_safe_join
from supplyops.sources.tables import SEQ


def repeats_with_kept(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(row, kept)``: every later row of a key beside the first one, which cleaning keeps."""
    row = F.struct(*[c for c in raw.columns if c != SEQ])
    first = (raw.groupBy(*keys).agg(F.min_by(row, SEQ).alias("kept"), F.min(SEQ).alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    return null_safe_join(raw.select(*keys, SEQ, row.alias("row")), first, list(keys)).where(f"{SEQ} <> _first").select("row", "kept")


def changed_columns(repeats: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """``table_name, column_name, repeats, changed`` for every column outside the key.

    Values are compared as stored; null equals null, and NaN equals NaN.
    """
    columns = [c for c in repeats.schema["row"].dataType.fieldNames() if c not in keys]
    changed = [F.count_if(~F.col(f"row.{c}").eqNullSafe(F.col(f"kept.{c}"))).alias(c) for c in columns]
    counts = repeats.agg(F.count(F.lit(1)).alias("_repeats"), *changed)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed")) for c in columns])).alias("_pair")
    return counts.select("_repeats", pairs).select(F.lit(table).alias("table_name"), "_pair.column_name", F.col("_repeats").alias("repeats"), "_pair.changed")
