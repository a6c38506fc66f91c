"""Mines hard negatives: close vectors of other labels, for each pair of an anchor and a positive.

Anchors are linked by a minimum spanning tree. For any vector, the score at an anchor
differs from that at its parent by at most the length of the edge times the vector's
norm. So most scores are only bounded, from parent to child, and a score is computed
where its bounds overlap the window that an anchor is looking for. The same search runs
twice: for the positives, and then for the negatives in the windows that these set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.storage import written
from tripforge.session import ship_package

#: Positives of an anchor, negatives of each positive, and the share of the positive's score, in percent, that a negative must have.
POSITIVES, NEGATIVES, WINDOW = 5, 10, (30, 90)
#: Factor of the rounding of components to integers.
SCALE = 256
#: Anchors that are broadcast at a time, and vectors that a task compares with them at a time.
ANCHOR_BLOCK = VECTOR_BLOCK = 2048

_FOUND = "anchor int, place int, id long, score long"


def labelled_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with components as floor(scale * x).

    Rows with a null vec_id, label, vector or component, or a component that isn't finite, go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    complete = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return written(complete.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")))


class AnchorTree:
    """Anchors in an order in which each comes after its parent, with the lengths of the edges."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        points = anchors.astype(np.float64)
        squares = (points ** 2).sum(1)
        apart = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)
        nearest, distance = np.zeros(len(points), int), apart[0].copy()
        self.order, self.parent = [0], np.full(len(points), -1)
        distance[0] = np.inf
        for _ in range(len(points) - 1):
            new = int(distance.argmin())
            self.order.append(new)
            self.parent[new] = nearest[new]
            closer = (apart[new] < distance) & (distance < np.inf)
            nearest[closer], distance[closer] = new, apart[new][closer]
            distance[new] = np.inf
        self.length = np.sqrt(((points - points[self.parent]) ** 2).sum(1))

    def scores(self, vectors: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, places, scores) of the vectors whose bounds `wanted(anchor, low, high)` selects."""
        largest = int(np.abs(self.anchors).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        kind = np.float64 if largest < 1 << 53 else np.int64
        anchors, vectors = self.anchors.astype(kind), vectors.astype(kind)
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        low, high = np.empty((2, len(anchors), len(vectors)))
        for anchor in self.order:
            parent = self.parent[anchor]
            if parent < 0:
                low[anchor] = high[anchor] = vectors @ anchors[anchor]
            else:
                # A little more than the exact distance, for rounding.
                reach = self.length[anchor] * norms * (1 + 1e-9) + 1
                low[anchor], high[anchor] = low[parent] - reach, high[parent] + reach
            places = np.flatnonzero(wanted(anchor, low[anchor], high[anchor]))
            scores = vectors[places] @ anchors[anchor]
            low[anchor, places] = high[anchor, places] = scores
            yield anchor, places, scores.astype(np.int64)


class _Best:
    """The best scores so far within each window of each anchor, ties to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self._most = low, high, most
        self.ids = [[np.empty(0, np.int64)] * low.shape[1] for _ in low]
        self.scores = [[np.empty(0, np.int64)] * low.shape[1] for _ in low]
        self._least = low.copy()

    def range(self, anchor: int) -> tuple[int, int]:
        """Scores outside this range can't enter any window of the anchor."""
        return self._least[anchor].min(), self.high[anchor].max()

    def add(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for place, (least, high) in enumerate(zip(self._least[anchor], self.high[anchor])):
            inside = (scores >= least) & (scores <= high)
            if not inside.any():
                continue
            both = np.concatenate([self.scores[anchor][place], scores[inside]]), np.concatenate([self.ids[anchor][place], ids[inside]])
            first = np.lexsort((both[1], -both[0]))[:self._most]
            self.scores[anchor][place], self.ids[anchor][place] = both[0][first], both[1][first]
            if len(first) == self._most:
                self._least[anchor, place] = both[0][first[-1]]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; components that one lacks are zero."""
    lengths = np.diff(column.offsets.to_numpy())
    vectors = np.zeros((len(column), width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return vectors


def _searcher(shared, same_label: bool, most: int) -> Callable:
    """Each task's `most` best vectors in every window of every anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, labels, low, high = shared.value
        best = _Best(low, high, most)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(at, VECTOR_BLOCK)
                vec_ids, vec_labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()

                def wanted(anchor: int, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
                    least, top = best.range(anchor)
                    fits = (vec_labels == labels[anchor]) == same_label
                    return fits & (vec_ids != ids[anchor]) & (highest >= least) & (lowest <= top)

                for anchor, places, scores in tree.scores(_matrix(part.column("vector"), tree.anchors.shape[1]), wanted):
                    best.add(anchor, vec_ids[places], scores)
        rows = [(anchor, place, len(ids)) for anchor, windows in enumerate(best.ids) for place, ids in enumerate(windows)]
        found = [np.repeat([row[i] for row in rows], [row[2] for row in rows]).astype(np.int32) for i in (0, 1)]
        found += [np.concatenate([part for windows in values for part in windows]) for values in (best.ids, best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in found], names=["anchor", "place", "id", "score"])

    return search


def _best_of(vectors: DataFrame, shared, same_label: bool, most: int) -> DataFrame:
    """The `most` best vectors over all tasks, with their rank in each window."""
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return vectors.mapInArrow(_searcher(shared, same_label, most), _FOUND).withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both sides are (vec_id, label, vector). An anchor's positives are its `positives` best
    vectors of the same label; the negatives of each are the best vectors of another label
    whose score is within `window` percent of the positive's. Ties go to the smaller
    vec_id. Vectors with the anchor's id take no part, missing components count as zero,
    and repeated rows each count. A negative positive score leaves an empty window. No
    anchor or no positive gives no row. Anchors are taken in blocks of bounded size.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    results = []
    rows = anchors.select("vec_id", "label", "vector").toLocalIterator()
    while block := [row for _, row in zip(range(ANCHOR_BLOCK), rows)]:
        matrix = np.zeros((len(block), max(width, *(len(row.vector) for row in block), 0)), np.int64)
        for i, row in enumerate(block):
            matrix[i, :len(row.vector)] = row.vector
        tree = AnchorTree(matrix)
        ids, labels = np.array([row.vec_id for row in block]), np.array([row.label for row in block])
        ends = np.iinfo(np.int64)
        open_ends = [np.full((len(block), 1), end) for end in (ends.min, ends.max)]
        everything = spark.sparkContext.broadcast((tree, ids, labels, *open_ends))
        found = written(_best_of(vectors, everything, True, positives))
        # An empty window where an anchor has fewer positives.
        low, high = np.full((len(block), positives), ends.max), np.full((len(block), positives), ends.min)
        for row in found.toLocalIterator():
            low[row.anchor, row["rank"] - 1], high[row.anchor, row["rank"] - 1] = -(-window[0] * row.score // 100), window[1] * row.score // 100
        windows = spark.sparkContext.broadcast((tree, ids, labels, low, high))
        names = spark.createDataFrame(list(enumerate(ids.tolist())), "anchor int, anchor_id long")
        positive = found.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        negative = _best_of(vectors, windows, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        results.append(written(negative.join(positive, ["anchor", "place"]).join(names, "anchor").select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
