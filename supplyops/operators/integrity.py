"""Foreign-key checks: null and orphan counts per reference.

The child side is first counted per key value (partial aggregation absorbs hot
keys), then matched against the distinct parent keys, so no child row is
shuffled individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reference_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: rows_checked, null_rows, orphan_rows for ``child.child_col → parent.parent_col``."""
    per_key = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.where(F.col(parent_col).isNotNull())
               .select(F.col(parent_col).alias("_k")).distinct()
               .withColumn("_hit", F.lit(True)))
    matched = per_key.join(parents, "_k", "left")
    return matched.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                   F.lit(0)).cast("long").alias("orphan_rows"),
    )
