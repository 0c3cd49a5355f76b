"""Data quality checks over the clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.plans.cleaning import with_clean_sql
from supplyops.sources.schemas import REFERENCES


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and orphan counts for every foreign key between the clean tables (14 rows).

    Each table is read once: its key columns are unpivoted into
    ``(role, slot, key)`` rows (``role`` 0 for a reference it holds, 1 for its
    own key as a parent), all tables are counted in one grouping, and child
    keys meet the parent keys in one join. Hot child keys collapse in the
    grouping's partial aggregation before anything is shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    parents = sorted({ref[2] for ref in REFERENCES})
    parent_slot = {name: i for i, name in enumerate(parents)}
    parent_key = {ref[2]: ref[3] for ref in REFERENCES}
    unpivoted = []
    for name in sorted({t for ref in REFERENCES for t in (ref[0], ref[2])}):
        entries = [F.struct(F.lit(0).alias("role"), F.lit(i).alias("slot"), F.col(col).cast("long").alias("key"))
                   for i, (child, col, _, _) in enumerate(REFERENCES) if child == name]
        if name in parent_slot:
            entries.append(F.struct(F.lit(1).alias("role"), F.lit(parent_slot[name]).alias("slot"),
                                    F.col(parent_key[name]).cast("long").alias("key")))
        unpivoted.append(tables[name].select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    counted = (reduce(DataFrame.unionByName, unpivoted)
               .groupBy("role", "slot", "key").agg(F.count(F.lit(1)).alias("n")))
    refs = spark.createDataFrame(
        [(i, child, col, parent, parent_slot[parent]) for i, (child, col, parent, _) in enumerate(REFERENCES)],
        "slot int, child_table string, child_column string, parent_table string, parent_slot int")
    children = counted.where(F.col("role") == 0).join(F.broadcast(refs.select("slot", "parent_slot")), "slot")
    present = (counted.where((F.col("role") == 1) & F.col("key").isNotNull())
               .select(F.col("slot").alias("parent_slot"), "key", F.lit(True).alias("_hit")))
    matched = children.join(present, ["parent_slot", "key"], "left")
    per_ref = matched.groupBy("slot").agg(
        F.sum("n").alias("rows_checked"),
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("_hit").isNull(), F.col("n"))).alias("orphan_rows"))
    zero = F.lit(0).cast("long")
    return (refs.join(per_ref, "slot", "left").orderBy("slot")
            .select("child_table", "child_column", "parent_table",
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                      for c in ("rows_checked", "null_rows", "orphan_rows")]))


def _check_sql(child: str, col: str, parent: str, parent_col: str) -> str:
    return (f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
            f"count(*) AS rows_checked, count(*) FILTER (WHERE c.{col} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
            f"(SELECT {parent_col} FROM clean_{parent} WHERE {parent_col} IS NOT NULL)) AS orphan_rows "
            f"FROM clean_{child} c")


REFERENTIAL_INTEGRITY_REPORT_SQL = with_clean_sql(
    sorted({t for ref in REFERENCES for t in (ref[0], ref[2])}),
    "\nUNION ALL\n".join(_check_sql(*ref) for ref in REFERENCES))
