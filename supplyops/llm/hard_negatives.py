"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt into blocks of bounded size, and every anchor visits every block. A
block is searched as a threshold join. Its index leaves out the last components of all
vectors as long as their norms show that these alone can't lift a pair over the
threshold. Scores are summed up over the indexed components, and a pair is only scored in
full if the norms of the rest could still lift it over the threshold. The threshold starts
high and is lowered, which brings more components into the index, until every window of
the anchor holds as many rows as are wanted.

Components are compared as whole numbers, so scores are exact and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyops.llm.staging import stage

#: Expected rows per block; a task holds one block in memory.
BLOCK_ROWS = 16_384
#: Anchors compared with a block at a time.
ANCHORS_AT_ONCE = 256
#: Thresholds, as shares of the highest score that the norms allow. The last one admits every pair that a window can hold.
THRESHOLDS = (0.7, 0.5, 0.35, 0.2, 0.1, None)
#: Norms are rounded, so bounds are widened by this share.
SLACK = 1e-9


class Block:
    """Rows to search. ``rest[i, k]`` is the norm of row ``i`` without its first ``k`` components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rest = rest_norms(vectors)

    def search(self, ids, labels, vectors, low, high, wanted: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """The best ``wanted`` rows in every window ``low <= score <= high`` of every anchor.

        ``low`` and ``high`` have a row per anchor and a column per window. Yields anchor
        number, window number, ids and scores, best first, the smaller id first among equals.
        """
        rest = rest_norms(vectors)
        longest = self.rest.max(0)
        scores, indexed = np.zeros((len(ids), len(self.ids))), 0
        waiting = np.arange(len(ids))
        for share in THRESHOLDS:
            # Components are indexed up to where the rest of any row can't reach the threshold by itself.
            needed = int(np.argmax(longest <= share * longest[0])) if share else vectors.shape[1]
            if needed > indexed:
                scores += vectors[waiting, indexed:needed] @ self.vectors[:, indexed:needed].T
                indexed = needed
            bound = np.maximum(low[waiting].min(1), share * rest[waiting, 0] * longest[0] if share else -np.inf)
            left = np.outer(rest[waiting, indexed], self.rest[:, indexed]) + SLACK * rest[waiting, :1] * longest[0]
            allowed = (self.labels == labels[waiting, None]) == same_label
            allowed &= self.ids != ids[waiting, None]
            anchor, row = np.nonzero(allowed & (scores + left >= bound[:, None]))
            exact = scores[anchor, row] + np.einsum("ij,ij->i", vectors[waiting[anchor], indexed:], self.vectors[row, indexed:])
            over = exact >= bound[anchor]
            anchor, row, exact = anchor[over], row[over], exact[over]
            order = np.lexsort((self.ids[row], -exact, anchor))
            anchor, row, exact = anchor[order], row[order], exact[order]
            ends = np.searchsorted(anchor, np.arange(len(waiting) + 1))
            open_ = []
            for number, which in enumerate(waiting.tolist()):
                found, its_scores = row[ends[number]:ends[number + 1]], exact[ends[number]:ends[number + 1]]
                # Scores fall, so a window is a slice.
                starts, stops = np.searchsorted(-its_scores, -high[which]), np.searchsorted(-its_scores, -low[which], "right")
                if not share or ((stops - starts >= wanted) | (low[which] >= bound[number]) | (low[which] > high[which])).all():
                    for window, (start, stop) in enumerate(zip(starts.tolist(), np.minimum(stops, starts + wanted).tolist())):
                        if start < stop:
                            yield which, window, self.ids[found[start:stop]], its_scores[start:stop]
                else:
                    open_.append(number)
            waiting, scores = waiting[open_], scores[open_]
            if not len(waiting):
                return


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of each vector without its first 0, 1, 2, ... components."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))]))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), width or (len(flat) // len(column) if len(column) else 0))


def _search_blocks(wanted: int, same_label: bool):
    """Rows come sorted by block, those to search before the anchors."""
    names = ["anchor_id", "window", "found_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            numbers, visiting = batch.column("block").to_numpy(), batch.column("visiting").to_numpy(zero_copy_only=False)
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(visiting.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if start == stop:
                    continue
                if numbers[start] != current:
                    current, parts, block = numbers[start], [], None
                part = slice(start, stop)
                vectors = _matrix(batch.column("vector")[part])
                if not visiting[start]:
                    parts.append((ids[part].copy(), labels[part].copy(), vectors.copy()))
                    continue
                if not parts:  # no rows in this block
                    continue
                block = block or Block(*(np.concatenate(columns) for columns in zip(*parts)))
                low, high = (_matrix(batch.column(c)[part]) for c in ("low", "high"))
                for first in range(0, stop - start, ANCHORS_AT_ONCE):
                    few = slice(first, first + ANCHORS_AT_ONCE)
                    own = ids[part][few]
                    found = [(own[a], w, f, s) for a, w, f, s in block.search(own, labels[part][few], vectors[few], low[few], high[few], wanted, same_label)]
                    if found:
                        sizes = [len(f) for _, _, f, _ in found]
                        columns = (np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes),
                                   np.concatenate([f[2] for f in found]), np.concatenate([f[3] for f in found]).astype(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return run


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, wanted: int, same_label: bool) -> DataFrame:
    """``(anchor_id, window, found_id, score, rank)``: the best rows of each window over all blocks."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    searched = rows.select(block.alias("block"), F.lit(False).alias("visiting"), "id", "label", "vector",
                           *[F.array().cast("array<double>").alias(c) for c in ("low", "high")])
    visitors = anchors.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), F.lit(True).alias("visiting"),
                              "id", "label", "vector", "low", "high")
    found = (searched.unionByName(visitors).repartition("block").sortWithinPartitions("block", "visiting")
             .mapInArrow(_search_blocks(wanted, same_label), "anchor_id long, window long, found_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive among ``rows`` (``vec_id``, ``embedding``, ``label``).

    ``anchor`` is a condition on ``vec_id`` that says which rows are anchors. The score of two rows
    is the inner product of their components, each taken as ``floor(scale * x)``. An
    anchor's positives are its ``positives`` best other rows of the same label. For each of
    them the result has the best ``negatives`` rows of other labels that score at least
    ``least_percent`` of the positive's score and no more than it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Of equal scores the smaller ``vec_id`` comes first. A positive
    without such rows, or with a negative score, gives none.

    Rows without ``vec_id`` or label, and those whose vector is null or has a null, infinite
    or undefined component, take no part. Of rows that repeat a ``vec_id`` the least by label
    and vector counts. Vectors must have one length. Other columns are not read.
    """
    usable = "id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stage(rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding").where(usable)
                 .groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*"), "vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    anchors = rows.withColumn("vec_id", F.col("id")).where(anchor).drop("vec_id")
    everything = [F.array(F.lit(bound).cast("double")).alias(name) for name, bound in (("low", "-infinity"), ("high", "infinity"))]
    nearest = stage(_best(rows, anchors.select("*", *everything), blocks, positives, same_label=True), "positives")

    def padded(bounds: Column, rest: str) -> Column:
        """As many windows for every anchor; those of missing positives hold nothing."""
        return F.slice(F.concat(bounds, F.array_repeat(F.lit(rest).cast("double"), positives)), 1, positives)
    windows = (nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
               .select("id", padded(F.transform("found", lambda f: F.ceil(f.score * least_percent / 100).cast("double")), "infinity").alias("low"),
                       padded(F.transform("found", lambda f: f.score.cast("double")), "-infinity").alias("high")))
    hardest = _best(rows, anchors.join(windows, "id"), blocks, negatives, same_label=False)
    return (hardest.join(nearest.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"),
                                        F.col("score").alias("positive_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
