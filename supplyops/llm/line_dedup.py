"""Fuzzy line deduplication across documents.

Lines are normalised, and each keeps its longest groups of neighbouring words: long
groups are rare, so lines that have one in common are few and likely to be alike. All
lines that share a group are compared by edit distance, and of every connected set of
lines only the first stays.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.llm.components import connected_components
from supplyops.llm.staging import stage

#: Shorter lines, counted in normalised characters, are left alone: they recur by nature.
MIN_CHARS = 30
#: Lines count as the same when at most this share of the longer one must be edited.
MAX_EDITS = 0.1
#: So many of a line's longest groups of three words are kept; with a tenth of the words changed, about 1 line in 1,000 shares none.
GROUPS = 8
#: Lines of fewer words keep groups of two as well: one changed word can break all their groups of three.
FEW_WORDS = 20
NORMALISED = r"trim(replace(regexp_replace(lower(line), '[\\p{P}\\p{S}\\p{Cc}]+', ''), '  ', ' '))"


def _longest_groups(size: int) -> str:
    """SQL for the longest groups of ``size`` of the ``words``, as integers: the length stands above 56 bits of a hash."""
    words = [f"get(words, i + {k})" for k in range(size)]
    length = " + ".join(f"coalesce(length({word}), 0)" for word in words)
    return f"""slice(sort_array(array_distinct(transform(sequence(0, greatest(0, size(words) - {size})), i ->
        shiftleft(CAST(least(127, {length}) AS BIGINT), 56) | shiftrightunsigned(xxhash64({size}, {', '.join(words)}), 8))), false), 1, {GROUPS})"""


SKETCH = f"""transform(array(split(normal, ' ')), words ->
    IF(size(words) < {FEW_WORDS}, concat({_longest_groups(3)}, {_longest_groups(2)}), {_longest_groups(3)}))[0]"""


def _near(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``left``, ``right``: hashes of raw lines) that are within ``MAX_EDITS`` of each other.

    Texts are fetched by the hash of the raw line, so only candidates are normalised again.
    """
    ends = pairs.select("left", "right", F.explode(F.array("left", "right")).alias("raw_id"))
    wanted = ends.select("raw_id").distinct()
    texts = (documents.where("doc_id is not null").select(F.explode(F.split("text", "\n")).alias("line"))
             .select(F.xxhash64("line").alias("raw_id"), "line").join(wanted.hint("merge"), "raw_id", "left_semi")
             .groupBy("raw_id").agg(F.first("line").alias("line")).select("raw_id", F.expr(NORMALISED).alias("normal")))
    return (ends.join(texts, "raw_id").groupBy("left", "right").agg(F.min("normal").alias("a"), F.max("normal").alias("b"))
            .where(F.expr(f"levenshtein(a, b, CAST(floor({MAX_EDITS} * greatest(length(a), length(b))) AS INT)) >= 0"))
            .select("left", "right"))


def _linked(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(node, component)`` of the lines that near-equal lines connect, by ``raw_id``.

    Lines are first compared with the first line of each word group they have. Then all
    that share a group are compared, except those that are connected already.
    """
    keys = distinct.select("raw_id", "chars", F.explode("sketch").alias("key"))
    similar_length = f"abs(a.chars - b.chars) <= {MAX_EDITS} * greatest(a.chars, b.chars)"
    first = keys.groupBy("key").agg(F.min(F.struct("raw_id", "chars")).alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first.*")
    stars = stage(first.alias("a").join(keys.alias("b"), "key").where("a.raw_id < b.raw_id").where(similar_length)
                  .select(F.col("a.raw_id").alias("left"), F.col("b.raw_id").alias("right")).distinct(), "line-pairs")
    near = stage(_near(documents, stars), "near-lines")
    connected = stage(connected_components(near, "left", "right"), "connected-lines")
    placed = (distinct.join(connected, F.col("raw_id") == F.col("node"), "left")
              .select("raw_id", "chars", F.coalesce("component", "raw_id").alias("component"), F.explode("sketch").alias("key")))
    others = (placed.alias("a").join(placed.alias("b").hint("merge"), "key").where("a.raw_id < b.raw_id AND a.component <> b.component")
              .where(similar_length).select(F.col("a.raw_id").alias("left"), F.col("b.raw_id").alias("right")).distinct())
    others = stage(others.join(stars.hint("merge"), ["left", "right"], "left_anti"), "line-pairs")
    return connected_components(near.union(_near(documents, others)), "left", "right")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines of ``documents`` (``doc_id``, ``text``) that repeat an earlier line, exactly or nearly.

    Returns ``(doc_id, line_no, first_doc_id, first_line_no)``, lines counted from 0.
    The first line of a group is the one with the smallest ``doc_id``, then the
    smallest number; it isn't reported. Letter case, punctuation and doubled blanks
    don't count, and lines under ``MIN_CHARS`` are left alone. Null and empty texts
    have no lines, rows without ``doc_id`` are left out, and rows that repeat a
    ``doc_id`` with the same text count once. Other columns are not read.

    All different lines that share one of their longest word groups are compared,
    unless other lines connect them already. Lines whose
    edits are spread over so many words that no such group is left don't meet.
    """
    numbered = F.posexplode(F.expr(rf"transform(split(text, '\n'), line -> struct(xxhash64(line) AS raw_id, {NORMALISED} AS normal))"))
    lines = stage(documents.where("doc_id is not null").select("doc_id", numbered.alias("line_no", "line"))
                  .select("doc_id", "line_no", "line.*").where(F.length("normal") >= MIN_CHARS)
                  .select("doc_id", "line_no", "raw_id", F.xxhash64("normal").alias("line_id"), F.length("normal").alias("chars"),
                          F.expr(SKETCH).alias("sketch")), "lines")
    distinct = lines.groupBy("line_id").agg(F.first("sketch").alias("sketch"), F.min("chars").alias("chars"), F.min("raw_id").alias("raw_id"))
    linked = _linked(documents, distinct)
    groups = distinct.join(linked, F.col("raw_id") == F.col("node")).select("line_id", F.xxhash64("component").alias("component"))
    placed = (lines.join(groups, "line_id", "left")
              .select("doc_id", "line_no", F.coalesce("component", "line_id").alias("group_id")))
    first = (placed.groupBy("group_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("group_id", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")))
    return (placed.join(first, "group_id").where("doc_id <> first_doc_id or line_no <> first_line_no")
            .select("doc_id", "line_no", "first_doc_id", "first_line_no").distinct())


def without_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with the lines in ``repeated`` cut out of ``text``; a document of which no word is left goes."""
    cut = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    left = F.expr(r"""array_join(filter(transform(split(row.text, '\n'), (l, i) -> IF(array_contains(numbers, i), NULL, l)),
                                        l -> l IS NOT NULL), '\n')""")
    return (rows.join(cut, F.col("row.doc_id") == F.col("doc_id"), "left")
            .select(F.when(F.col("numbers").isNull(), F.col("row")).otherwise(F.col("row").withField("text", left)).alias("row"), "numbers")
            .where(r"numbers IS NULL OR row.text RLIKE '[^\\x20\\x09-\\x0D]'")
            .select("row.*"))
