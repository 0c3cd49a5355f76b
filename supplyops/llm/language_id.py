"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text, most frequent first. The
distance between a document and a language is the sum, over the document's
profile, of how far each n-gram is out of place in the language's profile; an
n-gram missing there counts as the whole profile's length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Profiles are learned from about this many labelled documents of each language, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
#: Texts are counted in slices of so many characters, so memory stays bounded; only the word at a cut is split.
SLICE_CHARS = 1_000_000
UNDETERMINED = "und"
SPACE = 32
CHAR_BITS = 21


@functools.cache
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(0x110000)], np.int64)


def _count(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters with their counts.

    Letters are lower-cased; every other run of characters is one word boundary,
    which may begin or end an n-gram but doesn't stand inside one or alone.
    """
    parts = []
    for start in range(0, len(text or ""), SLICE_CHARS):
        raw = f" {text[start:start + SLICE_CHARS].lower()} ".encode("utf-32-le", "replace")
        codes = _letters()[np.frombuffer(raw, np.uint32)]
        letter = codes != SPACE
        codes = codes[letter | np.concatenate(([True], letter[:-1]))]
        if len(codes) < 2:
            continue
        letter = codes != SPACE
        pairs = codes[:-1] | codes[1:] << CHAR_BITS
        triples = (pairs[:-1] | codes[2:] << 2 * CHAR_BITS)[letter[1:-1]]
        parts.append(np.unique(np.concatenate((codes[letter], pairs, triples)), return_counts=True))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return parts[0] if len(parts) == 1 else _count(*map(np.concatenate, zip(*parts)))


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found.setdefault(lang, []).append(ngram_counts(text.as_py()))
        for lang, counts in found.items():
            grams, n = _count(*map(np.concatenate, zip(*counts)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                             ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without text or language teach nothing. What reaches the driver is
    ``PROFILE_SIZE`` integers and a count per language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r.documents for r in labelled.groupBy("lang").agg(F.count("*").alias("documents")).collect()}
    if not sizes:
        return {}
    documents = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), documents) < TRAINING_DOCUMENTS).select("lang", "text")
    counts = sample.mapInArrow(_training_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def _predictor(profiles: dict[str, list[int]]):
    languages = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x]) for x in languages])) if languages else np.empty(0, np.int64)
    ranks = np.full((len(known) + 1, len(languages)), -1)
    for column, language in enumerate(languages):
        ranks[np.searchsorted(known, profiles[language]), column] = np.arange(len(profiles[language]))

    def predict(text: str | None) -> tuple[str, float]:
        grams, counts = ngram_counts(text)
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0
        own = grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]
        place = np.searchsorted(known, own)
        place[known[np.minimum(place, len(known) - 1)] != own] = len(known)
        theirs = ranks[place]
        apart = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return languages[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(own))
    return predict


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added, from the whole ``text`` alone.

    ``score`` runs from 0 (no n-gram in common with the language) to 1 (equal
    profiles). A null text, one without any letter, and every text when there are
    no profiles get ``und`` and 0. Of languages equally near, the first by name is
    taken. Other columns pass through; existing columns of these two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(profiles)
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    schema = StructType([*documents.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(run, schema)
