"""Every job that has a DuckDB statement of its result returns the same rows as DuckDB
running that statement over the raw tables (sf0.001 and the odd tables)."""

from __future__ import annotations

import inspect

import pytest

from supplyops import jobs
from supplyops.plans import charts, cleaning, inventory, logistics, procurement, quality, recommendations
from supplyops.plans import returns, sales, scoring, suppliers
from tests.helpers import assert_same_rows, assert_same_schema, data_dir, duck

MODULES = [cleaning, procurement, suppliers, inventory, sales, logistics, returns, charts, scoring, quality,
           recommendations]


def _pairs():
    pairs = []
    for module in MODULES:
        for attr, value in vars(module).items():
            if not attr.endswith("_SQL") or not isinstance(value, str):
                continue
            name = attr[:-4].lower()
            fn = getattr(jobs, name, None)
            if fn is None or not callable(fn):
                continue
            if len(inspect.signature(fn).parameters) < 2:
                continue
            pairs.append((name, fn, value))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_report_has_a_statement():
    names = {p[0] for p in PAIRS}
    assert len(names) >= 75
    for expected in ("supplier_delay_rates", "customer_quartiles", "warehouse_procurement_vs_sales",
                     "abc_classification_cumulative", "referential_integrity_report", "clean_products"):
        assert expected in names


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb_statement(spark, dataset, name, fn, sql):
    path, con = dataset
    df = fn(spark, path)
    assert_same_schema(df, con, sql)
    assert_same_rows(df, con, sql)
