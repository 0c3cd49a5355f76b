"""Comparison helpers: run a DuckDB statement of a query over the raw tables and
compare its rows with a Spark DataFrame as an unordered multiset."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from supplyops.sources.schemas import RAW_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data: str):
    con = duckdb.connect()
    for t in RAW_SCHEMAS:
        path = os.path.join(data, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if v == v else "NaN"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql, limit_diff: int = 5):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:limit_diff]
        missing = [r for r in want if r not in gs][:limit_diff]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")


_TYPE_NAMES = {"bigint": "int64", "int": "int32", "integer": "int32", "double": "double", "string": "string",
               "varchar": "string", "date": "date", "boolean": "bool"}


def _type_name(t: str) -> str:
    t = t.lower().replace(" ", "")
    return t if t.startswith("decimal") else _TYPE_NAMES.get(t, t)


def assert_same_schema(df, con, sql):
    """Column names and types of a Spark result equal those of the DuckDB statement."""
    rel = con.sql(sql)
    got = [(f.name, _type_name(f.dataType.simpleString())) for f in df.schema.fields]
    want = [(c, _type_name(str(t))) for c, t in zip(rel.columns, rel.types)]
    assert got == want
