"""Business reports as stored views over the published clean tables.

Every report has a statement in SQL beside its DataFrame code. Here the same statement,
spelt for Spark and reading the published tables, is stored in the catalog, so SQL users
and dashboards find each report by name and always see the tables last published.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from supplyops.plans.cleaning import with_clean_sql

#: What the statements spell otherwise than Spark does.
SPARK_SPELLING = {"HUGEINT": "DECIMAL(38,0)", " // ": " div ", "strftime(ship_date, '%Y-%m')": "date_format(ship_date, 'yyyy-MM')"}


def over_published_tables(statement: str, database: str) -> str:
    """``statement``, which cleans raw tables first, as a Spark statement that reads the clean tables of ``database``."""
    tables = re.findall(r"(?:^WITH |,\n)kept_(\w+) AS", statement)
    body = statement.removeprefix(with_clean_sql(tables, "")).strip()
    for other, spark_sql in SPARK_SPELLING.items():
        body = body.replace(other, spark_sql)
    published = ",\n".join(f"clean_{t} AS (SELECT * FROM {database}.{t})" for t in tables)
    return f"WITH {published}\n{body}"


def store_views(spark: SparkSession, statements: Mapping[str, str], tables_database: str, views_database: str) -> None:
    """Store each of ``statements`` as the view ``views_database.<name>``, replacing an earlier view of that name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {views_database}")
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {views_database}.{name} AS {over_published_tables(statement, tables_database)}")
