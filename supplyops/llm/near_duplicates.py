"""Near-duplicate documents by fast similarity sketches.

A document is the set of its word shingles. Its sketch has a fixed number of
coordinates: in every round each shingle is thrown into one bin with a value that
grows from round to round, and a bin keeps its smallest value. Rounds go on until
every bin is filled; a second series of rounds serves one fixed bin each, which
guarantees the end. Two sketches agree in a coordinate with a probability equal to
the sets' Jaccard similarity, as sharply concentrated as with independent hashes,
at the cost of about one pass over a large set.

Documents that agree in a whole band of coordinates are candidates. Candidates are
gathered into groups, their full shingle sets are compared inside each group, and
the confirmed links give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.llm.components import connected_components
from supplyops.llm.hashing import mix, shingle_set, word_hashes
from supplyops.llm.staging import stage

#: Coordinates in a band.
BAND_ROWS = 6
#: Chance that a pair exactly at the threshold shares no band.
MISS_CHANCE = 1e-6
#: Documents and shingles of one comparison task; larger groups are compared block by block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2_000, 2_000_000
#: A pair is compared in full unless its sketches agree by so many standard deviations too little.
DEVIATIONS = 5
VALUE_BITS = np.uint64(44)


def bands_for(percent: int) -> int:
    """Bands needed for pairs of this similarity to meet with all but ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** BAND_ROWS))


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The fast similarity sketch of a set that isn't empty."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    start = 0
    while start < bins and (out == np.iinfo(np.uint64).max).any():
        rounds = np.arange(start, min(bins, start + max(1, 2 * bins // len(shingles))), dtype=np.uint64)
        drawn = mix(shingles[None, :] ^ mix(rounds)[:, None])
        place = (drawn >> np.uint64(40)) % np.uint64(bins)
        value = (rounds[:, None] << VALUE_BITS) | (mix(drawn) >> (np.uint64(64) - VALUE_BITS))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        start = int(rounds[-1]) + 1
    for empty in np.flatnonzero(out == np.iinfo(np.uint64).max):
        own = np.uint64(bins + empty)
        out[empty] = (own << VALUE_BITS) | (mix(shingles ^ mix(np.array([own]))) >> (np.uint64(64) - VALUE_BITS)).min()
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    bands = coordinates.reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, row])
    return keys.view(np.int64)


def _prints(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, keys = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(word_hashes(text.as_py()), size)
                counts.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                keys.append(band_keys(sketch(shingles, bands * BAND_ROWS)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _confirm(size: int, percent: int, bins: int):
    """Links within a block, or between two blocks, as pairs that keep every component whole."""
    cut = percent / 100 - DEVIATIONS * math.sqrt(percent / 100 * (1 - percent / 100) / bins)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        sets = [shingle_set(word_hashes(t), size) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        sketches = np.array([sketch(s, bins) for s in sets])
        flat, ends = np.concatenate(sets), np.cumsum(sizes)
        across = bool((group["low_block"] != group["high_block"]).any())
        blocks = group["block"].to_numpy()
        label = np.arange(len(sets))
        links = []
        for i in range(1, len(sets)):
            near = ((label[:i] != label[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])))
            if across:
                near &= blocks[:i] != blocks[i]
            near = np.flatnonzero(near)
            near = near[(sketches[near] == sketches[i]).mean(axis=1) >= cut]
            for j in near:
                if label[j] == label[i]:
                    continue
                other = flat[ends[j] - sizes[j]:ends[j]]
                at = np.searchsorted(sets[i], other)
                shared = int((sets[i][np.minimum(at, sizes[i] - 1)] == other).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((group["id"][i], group["id"][j]))
                    label[label == label[i]] = label[j]
        return pd.DataFrame(links, columns=["left", "right"]).astype("int64")
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents`` (``doc_id``, ``text``).

    Two documents are linked when 100 * shared shingles >= ``percent`` * all their
    shingles. ``component_id`` is the smallest ``doc_id`` reachable over links, and
    only that document is kept. A text with fewer words than a shingle is one
    shingle. A null text, or one without words, has none and is linked with
    nothing. Rows that repeat a ``doc_id`` are placed by their own texts, and exact
    repeats of the kept row are kept with it. A row without ``doc_id`` can't be named in a link: it gets a null
    component and is kept. Other columns are not read.

    Equal sets are collapsed before candidates are sought, so thousands of exact
    copies cost one comparison. A large group of different texts is compared in
    blocks of bounded size; inside a comparison, documents already known to be
    connected are not compared again.
    """
    bands = bands_for(percent)
    bins = bands * BAND_ROWS
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    prints = stage(texts.mapInArrow(_prints(shingle_words, bands),
                                    "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    named = prints.where("id is not null and n_shingles > 0")
    classes = stage(named.groupBy("set_a", "set_b", "n_shingles")
                    .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "distinct-sets")
    keys = classes.select("first_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first_id").alias("least_id"), F.max("first_id").alias("most_id"))
    pairs = keys.join(shared.where("least_id < most_id"), "key")
    groups = stage(connected_components(pairs, "first_id", "least_id")
                   .join(classes.groupBy(F.col("first_id").alias("node")).agg(F.sum("n_shingles").alias("n_shingles")), "node"),
                   "candidates")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = (texts.join(groups.join(blocks, "component").hint("merge"), F.col("id") == F.col("node"))
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "text", "component", "block", F.least("block", "with_block").alias("low_block"),
                       F.greatest("block", "with_block").alias("high_block"))
               .where(F.col("text").isNotNull() & F.col("text").rlike(r"[^ \t-\r]")))
    links = (members.groupBy("component", "low_block", "high_block")
             .applyInPandas(_confirm(shingle_words, percent, bins), "left long, right long"))
    linked = connected_components(stage(links, "confirmed"), "left", "right")
    component = (classes.drop("bands").join(linked, F.col("first_id") == F.col("node"), "left")
                 .select("set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.drop("bands").join(component, ["set_a", "set_b", "n_shingles"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
