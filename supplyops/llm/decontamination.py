"""Benchmark decontamination by searching test items for every training passage.

The test items form a BM25 inverted index whose terms are pairs of neighbouring
words. Every passage of every training document is a query against it. The search
is block-max WAND with a fixed threshold: postings are kept in blocks with their
largest weight, and an item is scored only where these bounds allow it to reach the
threshold. What the search finds is confirmed by the overlap of the passage with the
item's question, in word triples, and with its answer, in words.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyops.llm.hashing import shingle_set, word_hashes

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to be looked at in full.
MIN_SCORE = 0.4
#: Share that must recur of the question's word triples, and of the answer's words.
MIN_OVERLAP = 0.6
BLOCK_POSTINGS = 64
#: Items searched in one pass over the documents; larger test sets take several passes.
ITEMS_PER_INDEX = 20_000
FILTER_BITS = 22
SHINGLE = 3
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def terms_of(words: np.ndarray) -> np.ndarray:
    """A hash for each pair of neighbouring words, in order."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]


class ItemIndex:
    """BM25 postings of test items; weights are shares of the item's own score, so a full copy scores 1."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, *self._parts(text)) for i, text in items if len(word_hashes(text)) > 1]
        found = [Counter(terms_of(word_hashes(text)).tolist()) for _, text in items if len(word_hashes(text)) > 1]
        spread = Counter(term for terms in found for term in terms)
        mean = sum(sum(terms.values()) for terms in found) / max(1, len(found))
        postings = defaultdict(list)
        for number, terms in enumerate(found):
            length = K1 * (1 - B + B * sum(terms.values()) / mean)
            weights = {t: math.log(1 + (len(found) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (K1 + 1) / (n + length)
                       for t, n in terms.items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((number, weight / total))
        self.postings = {}
        for term, entries in postings.items():
            numbers, weights = zip(*entries)
            blocks = [max(weights[k:k + BLOCK_POSTINGS]) for k in range(0, len(weights), BLOCK_POSTINGS)]
            self.postings[term] = (numbers, weights, blocks, max(blocks))
        self.terms = np.array(sorted(self.postings), np.uint64)
        self.bounds = np.array([self.postings[t][3] for t in self.terms.tolist()])
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slot(self.terms)] = True
        longest = max((sum(terms.values()) + 1 for terms in found), default=1)
        self.passage_words, self.stride = 2 * longest, longest

    @staticmethod
    def _slot(terms: np.ndarray) -> np.ndarray:
        return (terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    @staticmethod
    def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of the question and of the answer: the last of several lines, if it has any word."""
        question, _, answer = text.rstrip().rpartition("\n")
        return (word_hashes(question), word_hashes(answer)) if question.strip() else (word_hashes(answer), word_hashes(""))

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """Every item that scores at least ``threshold`` for these terms, by block-max WAND."""
        cursors = [[0, *self.postings[t]] for t in terms]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]])
            bound, pivot = 0.0, 0
            while pivot < len(cursors) and (bound := bound + cursors[pivot][4]) < threshold:
                pivot += 1
            if pivot == len(cursors):
                break
            item = cursors[pivot][1][cursors[pivot][0]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][1][cursors[pivot + 1][0]] == item:
                pivot += 1
            ahead = cursors[:pivot + 1]
            for cursor in ahead:
                cursor[0] = bisect_left(cursor[1], item, cursor[0])
            blocks = [c for c in ahead if c[0] < len(c[1])]
            if sum(c[3][c[0] // BLOCK_POSTINGS] for c in blocks) >= threshold:
                score = sum(c[2][c[0]] for c in blocks if c[1][c[0]] == item)
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:
                ends = [c[1][min(len(c[1]), (c[0] // BLOCK_POSTINGS + 1) * BLOCK_POSTINGS) - 1] for c in blocks]
                target = min([*ends, *(c[1][c[0]] - 1 for c in cursors[pivot + 1:])]) + 1
                target = max(target, item + 1)
            for cursor in ahead:
                cursor[0] = bisect_left(cursor[1], target, cursor[0])
            cursors = [c for c in cursors if c[0] < len(c[1])]
        return found

    def matches(self, text: str | None) -> Iterator[tuple]:
        """``(item_id, score, question_overlap, answer_overlap, first_word)`` of each confirmed item, at its best passage."""
        words = word_hashes(text)
        terms = terms_of(words)
        at = np.flatnonzero(self.filter[self._slot(terms)])
        if not len(at):
            return
        place = np.minimum(np.searchsorted(self.terms, terms[at]), len(self.terms) - 1)
        real = self.terms[place] == terms[at]
        at, place = at[real], place[real]
        total = np.concatenate(([0.0], np.cumsum(self.bounds[place])))
        starts = np.arange(0, max(1, len(words) - self.stride), self.stride)
        low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + self.passage_words - 1)
        best: dict[int, tuple] = {}
        for k in np.flatnonzero(total[high] - total[low] >= MIN_SCORE - 1e-9):
            passage = words[starts[k]:starts[k] + self.passage_words]
            for number, score in self.search(set(terms[at[low[k]:high[k]]].tolist()), MIN_SCORE):
                item_id, question, answer = self.items[number]
                asked, answered = _overlap(question, passage, SHINGLE), _overlap(answer, passage, 1)
                if asked >= MIN_OVERLAP and answered >= MIN_OVERLAP and score > best.get(number, (0, 0))[1]:
                    best[number] = (item_id, score, asked, answered, int(starts[k]))
        yield from best.values()


def _overlap(part: np.ndarray, passage: np.ndarray, size: int) -> float:
    """Share of the part's shingles of ``size`` words in the passage; 1 if the part is empty."""
    size = min(size, len(part))
    return float(np.isin(shingle_set(part, size), shingle_set(passage, size)).mean()) if size else 1.0


def _search(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for match in index.matches(text.as_py())]
            columns = zip(*rows) if rows else [()] * 6
            types = [pa.int64()] * 2 + [pa.float64()] * 3 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])
    return run


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each test item that a document repeats, at the passage that matches it best.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read. Passages are twice as long as the longest item and
    overlap by half, so each item fits into one. Case and white space don't matter.
    Null texts, and items of fewer than two words, match nothing; an empty table on
    either side gives no rows. Rows that repeat a document are searched each time; a
    null ``doc_id`` or ``item_id`` stays null. Equal items are each reported.

    Only the items travel to the executors, at most about ``ITEMS_PER_INDEX`` at a
    time: a larger test set is dealt into several indexes, each searched in a pass of
    its own. The documents are never shuffled.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    parts = math.ceil(items.count() / ITEMS_PER_INDEX)
    found = documents.sparkSession.createDataFrame([], SCHEMA)
    for part in range(parts):
        share = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        leaks = documents.mapInArrow(_search(share), SCHEMA)
        found = leaks if part == 0 else found.union(leaks)
    return found
