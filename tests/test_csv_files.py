"""CSV files give back what was written."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from supplyops.plans.exchange import write_csv_tables
from supplyops.sources.tables import read_table, write_table
from supplyops.sources.versions import current_version

SCHEMA = "id long, a string, b string, price decimal(19,3), day date, x double, flag int"
TEXTS = [None, "", " ", "  padded\t", " nbsp ", '"', '"quoted"', '""', "a,b", "\\", "\\\\", "\\N", "\\n", "\\\\n", "line\nbreak", "\r\n", "\r",
         "end\\", "\\\n", "+0044", "007", "Übung 漢字 🙂", "#", "'", "null", "a\\\"b", ",", "\n"]


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")


def test_every_value_survives(spark):
    rng = random.Random(1)
    mixed = ["".join(rng.choice('\\nrN", \n\r\tx') for _ in range(rng.randrange(8))) for _ in range(400)]
    rows = [(i, a, rng.choice(TEXTS), rng.choice([None, Decimal("1.500"), Decimal("-0.001")]), rng.choice([None, dt.date(2024, 2, 29)]),
             rng.choice([None, 0.1, 1e300, float("inf")]), rng.choice([None, 1])) for i, a in enumerate([*TEXTS, *mixed])]
    df, path = spark.createDataFrame(rows, SCHEMA), _out()
    write_table(df.repartition(3), path, "csv")
    back = read_table(spark, path, "csv", df.schema)
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect())) == rows
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert sum(len(open(os.path.join(path, f), newline="", encoding="utf-8").read().split("\n")) - 2 for f in files) == len(rows), "one row is one line"


def test_single_text_column_and_empty_table(spark):
    for rows in ([(None,), ("",), (" ",)], []):
        df, path = spark.createDataFrame(rows, "a string"), _out()
        write_table(df, path, "csv")
        assert sorted(back.a or repr(back.a) for back in read_table(spark, path, "csv", df.schema).collect()) == sorted(r[0] or repr(r[0]) for r in rows)


def test_malformed_values_fail(spark):
    path = _out()
    write_table(spark.createDataFrame([("1", "x")], "id string, a string"), path, "csv")
    with pytest.raises(Exception):
        read_table(spark, path, "csv", spark.createDataFrame([], "id string, a date").schema).collect()


def test_exchanged_tables_are_compressed_and_come_back_whole(spark):
    rows = [(k, f" made up, \"{k % 7}\"\n" * 9) for k in range(2000)]
    df, folder = spark.createDataFrame(rows, "id long, a string"), tempfile.mkdtemp(prefix="csv-")
    write_csv_tables(spark, {"notes": df.repartition(2)}, folder)
    path = f"{current_version(spark, folder)}/notes"
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    assert sum(os.path.getsize(f"{path}/{f}") for f in files) * 5 < sum(len(a) for _, a in rows)
    assert sorted(map(tuple, read_table(spark, path, "csv", df.schema).collect())) == rows
