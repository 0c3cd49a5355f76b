"""Repeatable samples of an exact size.

``df.sample`` draws each row independently, so the sample size varies. Here
every row gets a seeded 64-bit hash of its key; rows are ordered by that hash
(the key breaks ties) and the first ``round(fraction × n)`` positions are kept
(half to even). The choice depends only on the key, the seed and the fraction,
never on partitioning, and every row has the same chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.operators.ordering import null_safe_join

#: Hashes are counted in ranges by their highest bits.
RANGE_BITS = 16


def sample_fraction(df: DataFrame, key: Sequence[str], fraction: float, seed: int = 42,
                    by: Sequence[str] = ()) -> DataFrame:
    """Exactly ``rint(fraction × n)`` distinct rows chosen without replacement.

    With ``by`` the count applies per group: ``rint(fraction × group size)``
    rows from every group.

    Rows are first counted per range of hashes. Ranges below the cut are taken
    whole, and only the range that holds the cut needs an order, so no more than
    the sample itself is shuffled, and a group with a third of all rows is spread
    over many tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    by = list(by)
    hashed = (df.withColumn("_h", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key]))
              .withColumn("_range", F.shiftright("_h", 64 - RANGE_BITS)))
    upto, take = F.sum("_n").over(Window.partitionBy(*by).orderBy("_range")), F.rint(F.sum("_n").over(Window.partitionBy(*by)) * float(fraction))
    cut = (hashed.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
           .select(*by, F.col("_range").alias("_cut"), (upto - F.col("_n")).alias("_below"), upto.alias("_upto"), take.alias("_take"))
           .where("_below < _take AND _take <= _upto").select(*by, F.struct("_cut", (F.col("_take") - F.col("_below")).alias("left")).alias("_at")))
    placed = null_safe_join(hashed, cut, by) if by else hashed.withColumn("_at", cut.select("_at").scalar())
    order = Window.partitionBy(*by, "_range").orderBy("_h", *key)
    return (placed.where("_range <= _at._cut").withColumn("_place", F.row_number().over(order))
            .where("_range < _at._cut OR _place <= _at.left").drop("_h", "_range", "_at", "_place"))
