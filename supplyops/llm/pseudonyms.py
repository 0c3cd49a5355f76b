"""Format-preserving pseudonyms for personal data.

Card, phone and social security numbers, IPv4 addresses and dates are found by their
form and validated. A keyed Feistel network then permutes each value within its own
format: a valid card number becomes another valid card number, a date another date.
A permutation gives equal values equal pseudonyms and different values different
ones, so records stay linked across documents, however their numbers are grouped.
E-mail addresses get a numbered address derived with the same key.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DATE, DAY_FIRST, MONTH_FIRST = r"\d{4}-\d{2}-\d{2}", r"\d{2}\.\d{2}\.\d{4}", r"\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
#: Between two groups of a card number; the next group must not begin a number of another form.
GAP = rf"[ -](?!{PHONE}|{ISO_DATE}|{DAY_FIRST}|{MONTH_FIRST}|{SOCIAL}|{IPV4})"
#: Card numbers as they are printed: in fours, as 4-6-5 or 4-6-4, or unbroken. Fours are taken as far as they go, see ``_apart``.
CARD = rf"\d{{4}}(?:{GAP}\d{{4}}){{3,}}(?:{GAP}\d{{3}})?|\d{{4}}(?:{GAP}\d{{4}}){{2}}{GAP}\d{{1,7}}|\d{{4}}{GAP}\d{{6}}{GAP}\d{{4,5}}|\d{{13,19}}"
#: Any of them, not inside a longer run of letters or digits.
PATTERN = rf"(?:{EMAIL}|(?<![\p{{L}}\p{{N}}.])(?:{IPV4}|{ISO_DATE}|{DAY_FIRST}|{MONTH_FIRST}|{SOCIAL}|{PHONE}|{CARD})(?![\p{{L}}\p{{N}}]|\.\d))"
#: Dates are permuted within spans of so many days from this day on.
DATE_ORIGIN, DATE_SIDES = "1920-01-01", (180, 360)
#: Valid social security numbers: 898 areas, and 99 groups of 9,999 serial numbers.
SOCIAL_SIDES = (898, 99 * 9999)


def feistel(value: Column, sides: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A keyed permutation of the integers below the product of ``sides``."""
    first, second = (F.lit(side).cast("long") if isinstance(side, int) else side for side in sides)

    def turn(state: Column, number: Column) -> Column:
        drawn = lambda half: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), first, second, number, half), 256), 1, 15),
                                    16, 10).cast("long")
        left, right = state["left"], state["right"]
        odd = number % 2 == 1
        return F.struct(F.when(odd, (left + drawn(right) % first) % first).otherwise(left).alias("left"),
                        F.when(odd, right).otherwise((right + drawn(left) % second) % second).alias("right"))
    start = F.struct(F.floor(value / second).cast("long").alias("left"), (value % second).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda state: state["left"] * second + state["right"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _check_sum(digits: Column, odd_first: int) -> Column:
    """The Luhn sum; every second digit counts double, from the last one if ``odd_first`` is 1, else from the one before."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, at: total + F.when((F.length(digits) - at + odd_first) % 2 == 1,
                                         F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substr(digits, at, F.lit(1)).cast("int") + 1))
        .otherwise(F.substr(digits, at, F.lit(1)).cast("int")))


def _in_form(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda at: F.when(
        F.substr(form, at, F.lit(1)).rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(form, F.lit(1), at))), F.lit(1)))
        .otherwise(F.substr(form, at, F.lit(1)))), "")


def _power(exponent: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), exponent)).cast("long")


def _number(digits: Column, key: str, kind: str) -> Column:
    """``digits`` permuted among the numbers of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    return F.lpad(feistel(digits.cast("long"), (_power(F.length(digits) - half), _power(half)), key, kind).cast("string"),
                  F.length(digits), F.lit("0"))


def _apart(found: Column) -> Column:
    """``found`` in parts, so that valid card numbers among more groups of four stand alone: a year or a security code may be next to them."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, group: Column) -> Column:
        card = F.substr(found, group * 5 + 1, F.lit(19))
        valid = (group * 5 >= state["end"]) & (F.length(card) == 19) & (_check_sum(_digits(card), 0) % 10 == 0)
        between = F.substr(found, state["end"] + 1, group * 5 - state["end"])
        return F.when(valid, F.struct((group * 5 + 19).alias("end"), F.concat(state["parts"], F.array(between, card)).alias("parts"))).otherwise(state)
    parts = F.aggregate(F.sequence(F.lit(0), F.floor(F.length(found) / 5).cast("int")), start, step,
                        lambda state: F.concat(state["parts"], F.array(F.substr(found, state["end"] + 1))))
    return F.when(found.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]"), parts).otherwise(F.array(found))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERN``, or of a part of it; a match that isn't valid stays as it is."""
    digits = _digits(found)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    card = _number(body, key, "card")
    card = F.concat(card, ((10 - _check_sum(card, 1) % 10) % 10).cast("string"))
    national = F.right(digits, F.lit(10))
    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), _number(national, key, "phone"))

    octets = F.split(found, r"\.")
    octet = lambda k: F.get(octets, F.lit(k)).cast("int")
    address = feistel(((octet(0).cast("long") * 256 + octet(1)) * 256 + octet(2)) * 256 + octet(3), (65536, 65536), key, "address")
    address = F.concat_ws(".", *[F.shiftright(address, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)])

    area, group, serial = (F.substr(digits, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
    social_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = (area - 1 - (area > 666).cast("long")) * SOCIAL_SIDES[1] + (group - 1) * 9999 + serial - 1
    moved = feistel(place, SOCIAL_SIDES, key, "social")
    moved_area = F.floor(moved / SOCIAL_SIDES[1]).cast("long") + 1
    moved_area = moved_area + (moved_area >= 666).cast("long")
    rest = moved % SOCIAL_SIDES[1]
    social = F.format_string("%03d-%02d-%04d", moved_area, F.floor(rest / 9999).cast("long") + 1, rest % 9999 + 1)

    def date(form: str) -> tuple[Column, Column]:
        day = F.try_to_timestamp(found, F.lit(form)).cast("date")
        since = F.datediff(day, F.lit(DATE_ORIGIN).cast("date")).cast("long")
        span = DATE_SIDES[0] * DATE_SIDES[1]
        moved = since - F.pmod(since, F.lit(span)) + feistel(F.pmod(since, F.lit(span)), DATE_SIDES, key, "date")
        return day.isNotNull(), F.date_format(F.date_add(F.lit(DATE_ORIGIN).cast("date"), moved.cast("int")), form)

    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    iso, day_first, month_first = date("yyyy-MM-dd"), date("dd.MM.yyyy"), date("MM/dd/yyyy")
    return (F.when(found.contains("@"), F.concat(F.lit("user"), F.conv(F.substring(F.sha2(F.concat(F.lit(key), F.lit("|email|"), F.lower(found)), 256), 1, 15), 16, 10),
                                                 F.lit("@example.org")))
            .when(whole(IPV4), F.when(F.forall(octets, lambda o: o.cast("int") < 256), address).otherwise(found))
            .when(whole(ISO_DATE), F.when(iso[0], iso[1]).otherwise(found))
            .when(whole(DAY_FIRST), F.when(day_first[0], day_first[1]).otherwise(found))
            .when(whole(MONTH_FIRST), F.when(month_first[0], month_first[1]).otherwise(found))
            .when(whole(SOCIAL), F.when(social_valid, social).otherwise(found))
            .when(whole(PHONE), _in_form(found, phone))
            .when(F.length(digits).between(13, 19) & (_check_sum(digits, 0) % 10 == 0), _in_form(found, card))
            .otherwise(found))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``(doc_id, text, n_pseudonyms)`` for each row of ``documents`` (``doc_id``, ``text``).

    ``key`` is a secret: who knows it can undo the numbers. A null text stays null with
    0 pseudonyms, and text without personal data is returned unchanged. Numbers that
    fail their validation (Luhn sum, octets, calendar) stay. Rows are treated one by
    one, so repeated rows give repeated results; other columns are not read.
    """
    pattern = F.lit(PATTERN)
    found = documents.select("doc_id", "text", F.when(F.col("text").rlike(r"[0-9@]"), F.regexp_extract_all("text", pattern, F.lit(0))).alias("found"))
    parts = found.withColumn("parts", F.transform("found", _apart))
    changed = parts.withColumn("changed", F.transform("parts", lambda match: F.transform(match, lambda x: pseudonym(x, key))))
    between = F.split("text", PATTERN)
    text = F.array_join(F.zip_with(between, F.concat(F.transform("changed", lambda match: F.array_join(match, "")), F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return changed.select(
        "doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"),
        F.greatest(F.lit(0), F.size(F.filter(F.arrays_zip(F.flatten("parts").alias("part"), F.flatten("changed").alias("new")), lambda x: x["part"] != x["new"]))).cast("long").alias("n_pseudonyms"))
