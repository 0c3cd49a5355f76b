"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text: each step shifts it by one bit and adds
a random number for the byte, so it depends on the last 64 bytes only. A chunk ends
where the hash has a given form. Boundaries thus follow the content, and an
insertion moves no boundary beyond its surroundings. Chunks with equal digests are
equal; neighbouring repeated chunks make up a repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyops.llm.hashing import mix
from supplyops.llm.staging import stage

GEAR = mix(np.arange(256, dtype=np.uint64))
#: A boundary on average every 32 bytes, beyond the least size of a chunk; no chunk is longer than the largest size.
BOUNDARY_BITS = 5
LEAST_BYTES, MOST_BYTES = 12, 256
#: Shorter repeated passages, such as common lines, are left alone.
MIN_PASSAGE_BYTES = 100
SLICE_BYTES = 4_000_000


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte, built by doubling the window six times."""
    hashes = GEAR[data]
    for power in range(6):
        width = 1 << power
        if len(hashes) > width:
            hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint64(width))
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of ``data`` ends."""
    ends, last = [], 0
    for start in range(0, len(data), SLICE_BYTES):
        before = min(start, 63)
        hashes = gear_hashes(np.frombuffer(data[start - before:start + SLICE_BYTES], np.uint8))[before:]
        for end in (np.flatnonzero(hashes >> np.uint64(64 - BOUNDARY_BITS) == 0) + start + 1).tolist():
            while end - last > MOST_BYTES:
                last += MOST_BYTES
                ends.append(last)
            if end - last >= LEAST_BYTES:
                last = end
                ends.append(last)
    while len(data) - last > MOST_BYTES:
        last += MOST_BYTES
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode("utf-8", "replace")
            ends = chunk_ends(data)
            digests = np.frombuffer(b"".join(hashlib.blake2b(data[a:b], digest_size=16).digest()
                                             for a, b in zip([0, *ends], ends)), np.int64)
            rows.append((doc_id, ends, digests[0::2], digests[1::2]))
        columns = zip(*rows) if rows else [()] * 4
        types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "ends", "digest_a", "digest_b"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of ``documents`` (``doc_id``, ``text``) that an earlier place already holds.

    Returns ``(doc_id, start, length, first_doc_id)``: ``length`` bytes from byte
    ``start`` of the UTF-8 text repeat text of ``first_doc_id``. The first place is
    the one with the smallest ``doc_id``, then the smallest position; it is not
    reported itself, so removing every reported passage leaves one copy of each.
    Passages are found to the nearest chunk boundary, and those under
    ``MIN_PASSAGE_BYTES`` are left out. A passage whose chunks have several first
    documents names the smallest.

    Null and empty texts have no chunks. Rows without ``doc_id`` can't be named and
    are left out. Rows that repeat a ``doc_id`` with the same text count
    once. Other columns are not read.
    """
    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = named.mapInArrow(
        _chunks, "doc_id long, ends array<int>, digest_a array<long>, digest_b array<long>")
    chunks = stage(chunks, "chunks").select("doc_id", F.posexplode(F.arrays_zip("ends", "digest_a", "digest_b")).alias("place", "chunk"),
                                            "ends")
    chunks = chunks.select(
        "doc_id", "place", F.col("chunk.digest_a").alias("digest_a"), F.col("chunk.digest_b").alias("digest_b"),
        F.col("chunk.ends").alias("end"), F.when(F.col("place") > 0, F.get("ends", F.col("place") - 1)).otherwise(0).alias("start"))
    known = (chunks.groupBy("digest_a", "digest_b")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest_a", "digest_b", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))
    repeats = (chunks.join(known.hint("merge"), ["digest_a", "digest_b"])
               .where("doc_id <> first_doc_id or start <> first_start")
               .select("doc_id", "start", "end", "place", "first_doc_id").distinct())
    order = Window.partitionBy("doc_id").orderBy("place")
    return (repeats.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .select("doc_id", F.col("start").cast("long"), (F.col("end") - F.col("start")).cast("long").alias("length"), "first_doc_id")
            .where(F.col("length") >= MIN_PASSAGE_BYTES))
