"""Quality rules: simple counts per document and a likelihood ratio against trusted text.

Words and word pairs of each document are hashed into buckets. Two multinomials over
the buckets, one of trusted documents and one of the raw corpus, give every bucket a
log-likelihood ratio; a document's score is the mean over its words and pairs. The
cut-off is the score that all but a few trusted documents reach, taken from trusted
documents that the multinomial hasn't seen.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.llm.staging import stage

WHITE_SPACE = r"[\\x20\\x09-\\x0D]+"
#: Buckets for words and word pairs.
BUCKETS = 65_536
#: Share of trusted documents that may score under the cut-off.
TRUSTED_LOSS = 0.002
#: Documents with fewer words, or with a larger percentage of repeated words, fail without regard to their score.
MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_WINDOW = 10, 20, 5

REPEATED_WORDS = f"""
    aggregate(
        sort_array(transform(
            filter(transform(ranked, (x, k) -> struct(x.place AS place,
                                                      x.gram <=> get(ranked, k - 1).gram OR x.gram <=> get(ranked, k + 1).gram AS twice)),
                   x -> x.twice),
            x -> x.place)),
        struct(0 AS seen, 0 AS total),
        (sum, place) -> struct(place + {REPEAT_WINDOW} AS seen, sum.total + least({REPEAT_WINDOW}, place + {REPEAT_WINDOW} - sum.seen) AS total),
        sum -> sum.total)"""


def word_features(documents: DataFrame) -> DataFrame:
    """``documents`` with ``words``, their ``hashes`` and the ``buckets`` of words and word pairs.

    ``buckets`` names ``hashes`` once, inside an array of one, so that they are
    computed once even where the optimizer merges the columns into one expression.
    """
    text = F.expr(r"trim(BOTH ' \t\n\r' || chr(11) || chr(12) FROM coalesce(text, ''))")
    return (documents.withColumn("stripped", text)
            .withColumn("words", F.expr(f"IF(stripped = '', array(), split(stripped, '{WHITE_SPACE}'))"))
            .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
            .withColumn("buckets", F.expr(f"""transform(array(hashes), words -> concat(
                transform(words, h -> CAST(h & {BUCKETS - 1} AS INT)),
                transform(slice(words, 2, size(words)), (h, i) -> CAST(xxhash64(words[i], h) & {BUCKETS - 1} AS INT))))[0]""")))


def base_counts(featured: DataFrame) -> DataFrame:
    """The counts of the simple rules, from the columns of ``word_features``."""
    grams = ", ".join(f"hashes[i + {k}]" for k in range(REPEAT_WINDOW))
    return (featured
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.expr("CAST(length(array_join(words, '')) AS LONG)"))
            .withColumn("n_symbols", F.expr("CAST(length(regexp_replace(stripped, '[^#*$%&|<>]+', '')) AS LONG)"))
            .withColumn("lines", F.expr(r"filter(split(coalesce(text, ''), '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
            .withColumn("n_dup_lines", F.expr("CAST(size(lines) - size(array_distinct(lines)) AS LONG)"))
            .withColumn("grams", F.expr(f"""IF(n_words < {REPEAT_WINDOW}, array(),
                transform(sequence(0, CAST(n_words AS INT) - {REPEAT_WINDOW}), i -> xxhash64({grams})))"""))
            .withColumn("ranked", F.expr("""IF(size(array_distinct(grams)) = size(grams), NULL,
                sort_array(transform(grams, (gram, place) -> struct(gram, place))))"""))
            .withColumn("n_repeat_words", F.expr(f"CAST(coalesce({REPEATED_WORDS}, 0) AS LONG)"))
            .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
            .drop("lines", "grams", "ranked"))


def bucket_counts(documents: DataFrame, counted: DataFrame) -> DataFrame:
    """How often each bucket occurs in ``documents`` and in those that ``counted`` marks as ``trusted``.

    The join shuffles the texts once at any size, as the trusted ids may not fit into every executor.
    ``explode_outer`` adds a null bucket for texts without words; ``explode`` would have the optimizer
    count the words of every text before the join too, to drop those texts early.
    """
    return (word_features(documents.join(counted.hint("merge"), "doc_id", "left"))
            .select("trusted", F.explode_outer("buckets").alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")))


def _bucket_weights(documents: DataFrame, counted: DataFrame) -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, each count raised by one."""
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = stage(every.join(bucket_counts(documents, counted), "bucket", "left").fillna(0), "bucket-counts")
    totals = counts.agg((F.sum("raw") + BUCKETS).alias("raw"), (F.sum("trusted") + BUCKETS).alias("trusted")).first()
    ratio = F.log((F.col("trusted") + 1) / totals.trusted) - F.log((F.col("raw") + 1) / totals.raw)
    return stage(counts.withColumn("ratio", ratio)
                 .agg(F.expr("transform(sort_array(collect_list(struct(bucket, ratio))), x -> x.ratio)").alias("weights")), "bucket-weights")


def judge_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The counts, ``score`` and verdict ``kept`` for each row of ``documents`` (``doc_id``, ``text``).

    ``trusted`` holds the ``doc_id`` of documents known to be good. Columns:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of five that occur twice or more in the
    text), ``base_failed``, ``score`` and ``kept``.

    Null, empty and blank texts have no words and fail. Without any trusted document
    only the counts decide. Repeated rows are counted and judged each time; a null
    ``doc_id`` is never trusted. Other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    trusted = stage(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted")
    # A hash of the ids decides: three quarters of the trusted documents are counted, a quarter sets the cut-off.
    checks = F.pmod(F.xxhash64("doc_id", F.lit("cut-off")), F.lit(4)) == 0
    weights = _bucket_weights(documents, trusted.where(~checks).withColumn("trusted", F.lit(True)))
    judged = (base_counts(word_features(documents))
              .withColumn("weights", weights.scalar())
              .withColumn("score", F.expr("aggregate(buckets, 0D, (sum, b) -> sum + weights[b]) / greatest(1, size(buckets))"))
              .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score"))
    judged = stage(judged, "quality")
    reached = (judged.join(trusted.where(checks), "doc_id", "left_semi").where("not base_failed")
               .agg(F.percentile_approx("score", TRUSTED_LOSS, 10_000)).first()[0])
    passed = F.col("score") >= reached if reached is not None else F.lit(True)
    return judged.withColumn("kept", ~F.col("base_failed") & passed)
