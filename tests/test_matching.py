"""Suppliers entered twice, against a comparison of all pairs. The misspelt suppliers are made up for the tests."""

import random
import re

from supplyops.plans.matching import duplicate_suppliers
from tests import builders as build


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, name):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", " ", "É"]) + name[at + rng.randrange(2):]
    return name or "x"


def test_equals_all_pairs(spark):
    rng = random.Random(9)
    firms = ["Norvale Materials", "Ashcombe", "Ab", "C", "Övre Stål & Co", "Norvale Metals"]
    rows = []
    for i in range(220):
        phone = rng.choice(["(050) 998-0619", "0509980619", "+44 1", "", "n/a", "0000", f"07{i}"])
        rows.append(build.supplier(i, misspelt(rng, rng.choice(firms))) | {"phone": phone, "contact_email": rng.choice([f"{i}@example.com", "Sales@Example.com ", "sales@example.com", ""])})
    plain = [(r["supplier_id"], re.sub(r"\s", "", r["supplier_name"].lower()), re.sub(r"\s", "", r["contact_email"].lower()), re.sub(r"\D", "", r["phone"])) for r in rows]
    wanted = {(a[0], b[0]) for a in plain for b in plain if a[0] < b[0] and a[1] and b[1] and (a[2] == b[2] != "" or a[3] == b[3] != "") and edits(a[1], b[1]) <= 2}
    found = duplicate_suppliers(build.raw(spark, "suppliers", rows)).collect()
    assert len(found) == len(wanted) > 500 and {(r.supplier_id, r.duplicate_id) for r in found} == wanted


def test_swapped_letters_and_empty_table(spark):
    rows = [build.supplier(2, "Norvale Materials") | {"phone": "(050) 998-0619"}, build.supplier(1, "NORVALE  Matreials") | {"phone": "0509980619"}]
    table = build.raw(spark, "suppliers", rows)
    assert [tuple(r) for r in duplicate_suppliers(table).collect()] == [(1, 2, "NORVALE  Matreials", "Norvale Materials")]
    assert duplicate_suppliers(table.limit(0)).count() == 0


def test_parts_of_names_are_not_broadcast(spark):
    """They take many times the room of the suppliers, so a small table of suppliers is no reason to gather them in one place."""
    found = duplicate_suppliers(build.raw(spark, "suppliers", [build.supplier(1), build.supplier(2)]))
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "contact" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
