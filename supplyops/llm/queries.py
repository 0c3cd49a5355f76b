"""The corpus operators with production settings, applied to a folder of tables."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyops.llm import (
    chunk_dedup,
    decontamination,
    language_id,
    licences,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    token_files,
)
from supplyops.sources.storage import warehouse_folder


def documents_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The rank file of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, with the third of the documents that taught nothing marked ``held_out``."""
    documents = documents_of(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    profiles = language_id.learn_profiles(documents.where(~held_out).select("doc_id", "text", "lang"))
    return (language_id.identify_languages(documents.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(documents_of(spark, source_dir), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of every document to files in the warehouse, then look each document up in them.

    The tokenizer is the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    documents = documents_of(spark, source_dir)
    folder = f"{warehouse_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.read_documents(spark, folder, documents.select("doc_id"))
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the smallest id of a group is kept."""
    return near_duplicates.near_duplicates(documents_of(spark, source_dir), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that a document repeats from an earlier one, as byte ranges."""
    return chunk_dedup.repeated_passages(documents_of(spark, source_dir))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items found in training documents, with how much of question and answer recurs."""
    return decontamination.find_leaks(documents_of(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled good and not toxic are the trusted ones."""
    trusted = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    judged = quality_rules.judge_quality(documents_of(spark, source_dir), trusted)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key is read from ``PSEUDONYM_KEY``. Without it each call draws its own, so
    values are linked within one result but not between results.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    return pseudonyms.pseudonymise(documents_of(spark, source_dir), key)


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paragraphs that state under which licence a document stands."""
    return licences.find_licences(documents_of(spark, source_dir))
