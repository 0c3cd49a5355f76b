"""Column medians for filling missing values.

Both medians are scalar subqueries: they are computed when a query selects the
column they fill, and cost nothing when it doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str) -> Column:
    """The exact median of non-null ``col``, interpolated for an even count (null if there is none).

    Rows are counted per distinct value before anything is ordered, so one task
    orders the distinct values only: prices, costs and days, of which there are few
    however many rows there are. That order spills to disk if need be.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    placed = (counts.withColumn("_n", F.sum("_c").over(Window.partitionBy()))
              .withColumn("_upto", F.sum("_c").over(Window.orderBy("_v"))))
    # The middle rows, counted from 1, are (n + 1) div 2 and n div 2 + 1.
    low, high = (F.min(F.when(F.col("_upto") >= F.expr(place), F.col("_v"))) for place in ("(_n + 1) div 2", "_n div 2 + 1"))
    return placed.agg(((low + high) / 2).alias("median")).scalar()


def approx_median(df: DataFrame, col: str, accuracy: int = 10000) -> Column:
    """An approximate median from one aggregation pass (null if there is no value)."""
    return df.agg(F.percentile_approx(F.col(col), 0.5, accuracy)).scalar()


def fill_with(df: DataFrame, col: str, value: Column, out_type: str | None = None) -> DataFrame:
    """Replace NULLs in ``col`` by ``value`` (both cast to ``out_type`` if given)."""
    current = F.col(col)
    if out_type:
        value, current = value.cast(out_type), current.cast(out_type)
    return df.withColumn(col, F.coalesce(current, value))
