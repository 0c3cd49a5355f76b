"""Licence notices: known, reworded and absent ones."""

from supplyops.llm.licences import find_licences

SCHEMA = "doc_id long, text string, family string, terms string"


def test_families(spark):
    prose = "The quiet river runs under an old stone bridge\nand the morning light is slow"
    texts = [f"{prose}\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "licensed under the APACHE license version 2.0\n\n" + prose,
             "This work is licensed under the GNU General Public License, version 3.", None, "", prose, "x", prose]
    texts += [prose.replace("river", f"river{i}") for i in range(80)]
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in enumerate(texts)] + [(None, "Released under the MIT License.", "", "")], SCHEMA)
    found = {(r.doc_id, r.paragraph_no): r.family for r in find_licences(docs).collect()}
    assert found == {(0, 2): "MIT", (1, 0): "CC-BY-NC-4.0", (2, 0): "Apache-2.0", (3, 0): "GPL-3.0", (None, 0): "MIT"}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
