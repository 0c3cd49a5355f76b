"""Vectorised hashes of words and word shingles.

All hashes are 64 bits wide and depend on the text alone, so every executor
computes the same ones.
"""

from __future__ import annotations

import re

import numpy as np

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SPACE_PATTERN = re.compile(rb"[ \t-\r]")
#: Texts are hashed in slices of about this many bytes, so memory stays bounded.
SLICE_BYTES = 4_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw.strip(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    letters = mix((place.astype(np.uint64) << np.uint64(8)) | data)
    letters[space] = 0
    return mix(np.add.reduceat(letters, starts))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; words are runs without ASCII white space, A-Z in lower case."""
    raw = (text or "").encode("utf-8", "replace").lower()
    if len(raw) <= SLICE_BYTES:
        return _hash_slice(raw)
    parts, start = [], 0
    while start < len(raw):
        gap = SPACE_PATTERN.search(raw, start + SLICE_BYTES)
        end = gap.end() if gap else len(raw)
        parts.append(_hash_slice(raw[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return np.empty(0, np.uint64)
    span = min(size, len(words))
    count = len(words) - span + 1
    total = np.full(count, span, np.uint64)
    for place in range(span):
        total = mix(total + words[place:place + count])
    return np.unique(total)
