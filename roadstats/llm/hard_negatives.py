"""Hard negatives by bounds along a spanning tree of anchors.

Anchors are taken in portions of bounded size.  A minimum spanning tree links the
anchors of a portion, so a parent and its child lie close together.  For a row r,
the scores of parent p and child c differ by ``|(c - p) . r|``, which is at most the
length of their edge times the norm of r.  A task therefore starts with the exact
scores of the root, passes bounds down the tree, and scores a child anew only where
its bounds overlap the window of scores that could still enter its result.

Every row meets every anchor, without a shuffle: tasks keep the best few rows for
each anchor, and only those are merged.  The anchors of a portion are searched
first among themselves, which narrows the windows before the table is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.vectors import as_matrix
from roadstats.session import materialize, scratch_dir

_ANY = 1 << 62
#: Bounds are computed in floating point; they are widened by this share.
_SLACK = 1e-9


@dataclass
class AnchorTree:
    """Anchors with the parent of each, the length of the edge to it, and the levels from the root down."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """A minimum spanning tree by distance, grown from the first anchor."""
    points, n = vectors.astype(float), len(ids)
    square = (points ** 2).sum(1)
    nearest, parent, depth = np.full(n, np.inf), np.zeros(n, int), np.zeros(n, int)
    outside, at = np.ones(n, bool), 0
    for _ in range(n - 1):
        outside[at] = False
        gap = np.maximum(square + square[at] - 2 * (points @ points[at]), 0)
        closer = outside & (gap < nearest)
        nearest[closer], parent[closer] = gap[closer], at
        at = int(np.where(outside, nearest, np.inf).argmin())
        depth[at] = depth[parent[at]] + 1
    edge = np.sqrt(((points - points[parent]) ** 2).sum(1))
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
    return AnchorTree(ids, labels, vectors, parent, edge, levels)


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floating point if their products stay exact there, else as Python's whole numbers."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    kind = float if most < 1 << 53 else object
    return a.astype(kind), b.astype(kind)


def _overlapping(tree: AnchorTree, rows: np.ndarray, fits: np.ndarray, low: np.ndarray, high: np.ndarray
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, row and exact score of all pairs that fit and may score from low to high."""
    anchors, rows = _exact(tree.vectors, rows)
    norm = np.sqrt((rows.astype(float) ** 2).sum(1)) * (1 + _SLACK)
    middle, reach = np.zeros(fits.shape), np.zeros(fits.shape)
    for depth, level in enumerate(tree.levels):
        if depth:
            parent = tree.parent[level]
            middle[level] = middle[parent]
            reach[level] = reach[parent] + tree.edge[level, None] * norm + _SLACK * np.abs(middle[parent])
        wide, mid = reach[level] if depth else np.full((1, len(rows)), np.inf), middle[level]
        open_ = fits[level] & (mid + wide >= low[level, None]) & (mid - wide <= high[level, None])
        if not depth or open_.mean() > 0.05:
            # Where many pairs are open, one product for the level costs less than picking them.
            scores = anchors[level] @ rows.T
            middle[level], reach[level] = scores, 0
            at, row = np.nonzero(open_)
            exact = scores[at, row]
        else:
            at, row = np.nonzero(open_)
            exact = (anchors[level[at]] * rows[row]).sum(1)
            middle[level[at], row], reach[level[at], row] = exact, 0
        yield level[at], row, exact.astype(np.int64)


class _Best:
    """The first ``keep`` rows of each slot, by falling score, then id.

    Anchor a has the slots a * width to (a + 1) * width - 1, each with a window of scores.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low.copy(), high, keep
        self.found = [np.zeros(0, np.int64)] * 3

    def add(self, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        hit, place = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        new = anchor[hit] * self.low.shape[1] + place, score[hit], ids[hit]
        self.found = [np.concatenate(pair) for pair in zip(self.found, new, strict=True)]

    def settle(self) -> None:
        """Drop what can't be among the first any more, and raise the windows to match."""
        slot, score, ids = self.found
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.found = [c[rank < self.keep] for c in (slot, score, ids)]
        last = rank == self.keep - 1
        self.low.reshape(-1)[slot[last]] = score[last]


def _search(tree: AnchorTree, best: _Best, alike: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Add to ``best`` the other rows with the anchor's label, or those with another one."""
    size = max(16, (1 << 22) // max(1, len(tree.ids)))
    for start in range(0, len(ids), size):
        part = slice(start, start + size)
        fits = (tree.labels[:, None] == labels[None, part]) == alike
        fits &= tree.ids[:, None] != ids[None, part]
        for anchor, row, score in _overlapping(tree, vectors[part], fits, best.low.min(1), best.high.max(1)):
            best.add(anchor, ids[part][row], score)
        best.settle()


def _first_rows(rows: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, keep: int, alike: bool) -> DataFrame:
    """``slot, score, id, rank``: the first rows of each slot among all rows."""
    width = tree.vectors.shape[1]
    known = _Best(low, high, keep)
    _search(tree, known, alike, tree.ids, tree.labels, tree.vectors)
    low = known.low

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(low, high, keep)
        for batch in batches:
            _search(tree, best, alike, batch.column(0).to_numpy(), batch.column(1).to_numpy(), as_matrix(batch.column(2), width))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.found], ["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "x").mapInArrow(search, "slot bigint, score bigint, id bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep))


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                        high_percent: int = 95, portion: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in a window.

    ``vectors`` has ``vec_id`` and ``label`` (whole numbers), ``vector`` (arrays of whole
    numbers, see `vectors.fixed_point`) and the boolean ``anchor``.  The score of two rows
    is their inner product; higher scores come first, ties by smaller id.  The positives
    of an anchor are its first ``positives`` other rows of the same label.  A row of
    another label counts from ``low_percent`` to ``high_percent`` of the positive's score.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``;
    a positive without a row in its window gives none.

    Rows without an id, label or vector, and vectors that hold NULL, take no part.
    Rows under one id count once: the smallest by label, then vector.  A shorter vector
    counts as if it ended in zeros.  Scores must fit 64 bits.  An empty table gives no
    rows; other columns are ignored.  ``portion`` bounds how many anchors are searched,
    and held on Spark's driver, at a time; each portion reads the table twice.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                            F.col("vector").cast("array<bigint>").alias("x"), F.coalesce("anchor", F.lit(False)).alias("anchor")).where(
        "id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL AND NOT exists(x, c -> c IS NULL)")
    rows = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    count, width = rows.agg(F.count_if("anchor"), F.coalesce(F.max(F.size("x")), F.lit(0))).head()
    portions = -(-count // portion)
    folder = scratch_dir(spark, "hard_negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/portion=-1")
    for k in range(portions):
        taken = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(portions)) == k)).orderBy("id").select("id", "label", "x").toArrow().combine_chunks()
        if not len(taken):
            continue
        ids, labels, x = (taken.column(c).combine_chunks() for c in range(3))
        tree = spanning_tree(ids.to_numpy(), labels.to_numpy(), as_matrix(x, width))
        n = len(ids)
        near = _first_rows(rows, tree, np.full((n, 1), -_ANY), np.full((n, 1), _ANY), positives, True).toArrow()
        slot, score, found, rank = (near.column(c).to_numpy() for c in range(4))
        # Slots without a positive get a window that nothing fits.
        low, high = np.full((n, positives), _ANY), np.full((n, positives), -_ANY)
        low[slot, rank - 1], high[slot, rank - 1] = -(-score * low_percent // 100), score * high_percent // 100
        pairs = spark.createDataFrame(pa.table({
            "slot": slot * positives + rank - 1, "anchor_id": ids.to_numpy()[slot], "positive_id": found, "positive_score": score}))
        hard = _first_rows(rows, tree, low, high, negatives, False)
        (hard.join(F.broadcast(pairs), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/portion={k}"))
    return spark.read.schema(schema).parquet(folder).drop("portion")
