"""Suppliers that were entered twice under different ids.

Two suppliers are taken for one firm if they share an e-mail address or phone number and
their names differ by at most ``MAX_EDITS`` characters. Names alone prove nothing, as
different firms share them.

A contact that very many suppliers give, such as a placeholder number, must not bring all
of them together. Names are therefore cut into one part more than there may be edits, so
near names have a whole part in common, and only suppliers that share a contact and such a
part are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PARTS = MAX_EDITS + 1

# Part p of a name of `size` characters starts behind character p * size div PARTS.
_START, _END = (f"CAST((p + {k}) * size div {PARTS} AS INT)" for k in (0, 1))
#: The parts of a name, as the shorter or equally long one of a pair.
OWN_PARTS = f"""transform(sequence(0, {PARTS - 1}), p -> struct(length(name) AS size, p AS part,
    transform(array(length(name)), size -> substring(name, {_START} + 1, {_END} - {_START}))[0] AS letters))"""
#: Where the parts of a name up to MAX_EDITS characters shorter may stand in a name, moved by as many characters at most.
POSSIBLE_PARTS = f"""array_distinct(flatten(flatten(transform(sequence(greatest(1, length(name) - {MAX_EDITS}), length(name)), size ->
    transform(sequence(0, {PARTS - 1}), p -> transform(sequence(greatest(-{MAX_EDITS}, -{_START}), {MAX_EDITS}), moved ->
        struct(size, p AS part, substring(name, {_START} + moved + 1, {_END} - {_START}) AS letters)))))))"""


def duplicate_suppliers(sup: DataFrame) -> DataFrame:
    """Pairs of supplier ids that probably are one firm: ``supplier_id`` (the smaller), ``duplicate_id`` and both names.

    Names and e-mails are compared without case and white space, phones by their digits.
    Empty values agree with nothing.
    """
    plain = [F.regexp_replace(F.lower(c), r"[\s\p{Z}]+", "") for c in ("supplier_name", "contact_email")]
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    contacts = F.array(F.struct(F.lit("email").alias("kind"), plain[1].alias("value")), F.struct(F.lit("phone").alias("kind"), digits.alias("value")))
    known = (sup.select(F.col("supplier_id").alias("id"), plain[0].alias("name"), F.explode(contacts).alias("contact"))
             .where("name <> '' AND contact.value <> ''"))
    own = known.select(F.col("id").alias("a"), F.col("name").alias("a_name"), "contact", F.explode(F.expr(OWN_PARTS)).alias("key"))
    possible = known.select(F.col("id").alias("b"), F.col("name").alias("b_name"), "contact", F.explode(F.expr(POSSIBLE_PARTS)).alias("key"))
    # The parts take far more room than the table that they are cut from, by whose size Spark would decide to broadcast them.
    near = (own.join(possible.hint("merge"), ["contact", "key"]).where("a <> b").where(F.levenshtein("a_name", "b_name", MAX_EDITS) >= 0)
            .select(F.least("a", "b").alias("supplier_id"), F.greatest("a", "b").alias("duplicate_id")).distinct())
    names = sup.select(F.col("supplier_id").alias("id"), F.col("supplier_name").alias("name"))
    return (near.join(names.withColumnsRenamed({"id": "supplier_id", "name": "supplier_name"}), "supplier_id")
            .join(names.withColumnsRenamed({"id": "duplicate_id", "name": "duplicate_name"}), "duplicate_id")
            .select("supplier_id", "duplicate_id", "supplier_name", "duplicate_name"))
