"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every
result as Parquet to the shared checkpoint folder and reads it again, so a stage
starts from stored rows and a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyops.llm import decontamination, fuzzy_lines, language_id, line_dedup, near_duplicates, packing
from supplyops.llm.queries import documents_of, tokenizer_file
from supplyops.llm.staging import stage

#: A text this far from every language is no text in a known language.
MIN_LANGUAGE_SCORE = 0.15


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that resemble no language of the labelled documents."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), profiles)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line; a document left without a word goes. ``n_chars`` follows the text."""
    left = line_dedup.without_lines(docs, fuzzy_lines.fuzzy_repeats(docs))
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the ``benchmark`` table."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near-duplicates", unique_documents),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = documents_of(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
