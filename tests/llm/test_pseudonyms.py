"""Pseudonyms keep their format and stay linked; all personal data here is made up for the test."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from supplyops.llm.pseudonyms import feistel, pseudonymise

SCHEMA = "doc_id long, text string, found string, changed string"


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_feistel_is_a_permutation(spark):
    for sides in ((7, 11), (180, 36), (1000, 100)):
        size = sides[0] * sides[1]
        rows = spark.range(size).select(feistel(F.col("id"), sides, "key", "test").alias("x")).collect()
        assert sorted(r.x for r in rows) == list(range(size)) and [r.x for r in rows] != list(range(size))


@pytest.fixture(scope="module")
def changed(spark):
    texts = ["Card 4111 1111 1111 1111, again 4111111111111111.", "no 4111111111111112 card", "10.0.255.7 and 300.1.1.1, 1.2.3.4.5",
             "call +1 (017) 555-7713 or 017-555-7713!", "born 1984-02-29, 29.02.1984 or 02/29/1984; not 2023-02-30", "ssn 123-45-6789, not 000-45-6789",
             "Mail a.b@mail7.example.com; A.B@mail7.example.com", None, "", "plain text", "x " * 100_000 + "4111111111111111"]
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in enumerate(texts)], SCHEMA)
    return texts, {r.doc_id: (r.text, r.n_pseudonyms) for r in pseudonymise(docs, "key").collect()}


def test_formats_and_links(changed):
    texts, found = changed
    grouped, plain = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})\.", found[0][0]).groups()
    assert grouped.replace(" ", "") == plain != "4111111111111111" and luhn(plain)
    assert found[10][0] == "x " * 100_000 + plain
    address, = re.fullmatch(r"(\S+) and 300\.1\.1\.1, 1\.2\.3\.4\.5", found[2][0]).groups()
    assert address != "10.0.255.7" and all(int(x) < 256 for x in address.split("."))
    first, second = re.fullmatch(r"call \+1 (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})!", found[3][0]).groups()
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "0175557713"
    iso, day, month = re.fullmatch(r"born (\S+), (\S+) or (\S+); not 2023-02-30", found[4][0]).groups()
    date = datetime.date.fromisoformat(iso)
    assert date != datetime.date(1984, 2, 29) and (day, month) == (date.strftime("%d.%m.%Y"), date.strftime("%m/%d/%Y"))
    assert re.fullmatch(r"ssn (?!123-45-6789)\d{3}-\d\d-\d{4}, not 000-45-6789", found[5][0])
    one, two = re.fullmatch(r"Mail (user\d+@example\.org); (\S+)", found[6][0]).groups()
    assert one == two


def test_other_text_stays(changed):
    texts, found = changed
    assert all(found[i] == (texts[i], 0) for i in (1, 7, 8, 9))
    assert [found[i][1] for i in (0, 2, 3, 4, 5, 6)] == [2, 1, 2, 3, 1, 2]


def test_numbers_side_by_side(spark):
    """Every personal number is replaced, whatever number stands beside it; the others stay."""
    card, phone, long_card = "4111 1111 1111 1111", "555-123-4567", "6200 0000 0000 0000 000"
    cases = [(f"{card} 123", 1, " 123"), ("4111111111111111 12", 1, " 12"), (f"{phone} 555-987-6543", 2, ""), (f"{phone} 2024-01-02", 2, ""),
             (f"{card} {phone}", 2, ""), (f"{card} 2024-01-02", 2, ""), (f"2024 {card}", 1, ""), (f"12 {card}", 1, ""), (f"{card} 5500-0000-0000-0004 2024", 2, " 2024"),
             (f"2024 {phone}", 1, ""), ("3782 822463 10005 1234", 1, " 1234"), (long_card, 1, ""), (f"{card} 123-45-6789", 2, ""), (f"{card} 10.0.255.7", 2, "")]
    docs = spark.createDataFrame([(i, t, "", "") for i, (t, _, _) in enumerate(cases)], SCHEMA)
    found = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    for i, (text, count, end) in enumerate(cases):
        assert found[i].n_pseudonyms == count, (text, found[i])
        assert found[i].text.endswith(end) and re.sub(r"\d+", "0", found[i].text) == re.sub(r"\d+", "0", text)
        assert not any(number in found[i].text for number in (card, card.replace(" ", ""), phone, "555-987-6543"))


def test_empty_table(spark):
    assert pseudonymise(spark.createDataFrame([], SCHEMA), "key").count() == 0
