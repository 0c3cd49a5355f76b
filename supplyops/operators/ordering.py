"""Positions and running sums over a total order, without one giant partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
task. For entity-level orders (products by value, customers by revenue) that
does not scale, so ``running_totals`` works in three distributed steps:

1. ``repartitionByRange`` splits the rows into contiguous, balanced key ranges;
   the range index becomes ``_bucket`` and the result is checkpointed so both
   uses below see the same assignment.
2. A window partitioned by ``_bucket`` computes running sums inside each range.
3. Per-range totals (one row per bucket, a bounded table) are prefix-summed and
   broadcast back as offsets.

Ties in the first sort key do not overload a bucket because the range
partitioner splits on the full (unique) sort key. ``ntile`` and ``rank_desc``
build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyops.sources.storage import cut_lineage

BEFORE = "_before"
UPTO = "_upto"
GRAND = "_grand"


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def running_totals(df: DataFrame, order_by: Sequence[Column], weight: Column | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Add ``_before`` (sum of ``weight`` over rows strictly ahead), ``_upto`` and ``_grand``.

    ``order_by`` must be a total order (end it with a unique key). With no
    ``weight`` every row weighs 1, so ``_before`` is the 0-based position.
    """
    n_buckets = buckets or _default_buckets(df)
    w = weight if weight is not None else F.lit(1).cast("long")
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(n_buckets, *order_by)
              .withColumn("_bucket", F.spark_partition_id()))
    ranged = cut_lineage(ranged)
    inside = Window.partitionBy("_bucket").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_w").over(inside))
    sizes = ranged.groupBy("_bucket").agg(F.sum("_w").alias("_size"))
    # At most n_buckets rows: a bounded table, so the global window and broadcast are safe.
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(GRAND),
    )
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(UPTO, F.col("_offset") + F.col("_local"))
    out = out.withColumn(BEFORE, F.col(UPTO) - F.col("_w"))
    return out.drop("_bucket", "_local", "_offset", "_w")


def ntile(df: DataFrame, order_by: Sequence[Column], tiles: int, name: str,
          buckets: int | None = None) -> DataFrame:
    """Equal-count tiles 1..tiles in ``order_by`` order; the first ``n mod tiles`` get one extra row."""
    pos = running_totals(df, order_by, buckets=buckets)
    n, p = F.col(GRAND), F.col(BEFORE)
    q = F.call_function("div", n, F.lit(tiles).cast("long"))
    r = n - q * tiles
    big = r * (q + 1)
    tile = F.when(p < big, F.call_function("div", p, q + 1) + 1).otherwise(
        r + F.call_function("div", p - big, F.when(q > 0, q).otherwise(F.lit(1))) + 1)
    return pos.withColumn(name, tile.cast("int")).drop(BEFORE, UPTO, GRAND)


def rank_desc(df: DataFrame, group_cols: Sequence[str], value_col: str, tie_cols: Sequence[str],
              name: str, buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` (ties share, gaps follow) of ``value_col`` descending within each group.

    Equivalent to 1 + the number of rows in the group with a strictly larger
    value; computed from global positions, so a large group is spread over
    many tasks.
    """
    order = ([F.col(g).asc_nulls_first() for g in group_cols]
             + [F.col(value_col).desc_nulls_last()]
             + [F.col(t).asc_nulls_first() for t in tie_cols])
    pos = running_totals(df, order, buckets=buckets)
    starts = pos.groupBy(*group_cols).agg(F.min(BEFORE).alias("_gstart"))
    vstarts = pos.groupBy(*group_cols, value_col).agg(F.min(BEFORE).alias("_vstart"))
    out = null_safe_join(pos, starts, list(group_cols))
    out = null_safe_join(out, vstarts, [*group_cols, value_col])
    rank = (F.col("_vstart") - F.col("_gstart") + 1).cast("int")
    return out.withColumn(name, rank).drop(BEFORE, UPTO, GRAND, "_gstart", "_vstart")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right copies of the keys are dropped."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
