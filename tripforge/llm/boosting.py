"""A small gradient-boosted classifier that Spark trains on every example.

Examples with the same features are one row with counts. Each tree takes two passes
over these rows: tasks add up gradients by feature and range of values, and only the sums,
whose number does not depend on that of the examples, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS, BINS, RATE = 40, 16, 0.3


def feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The `features` of a batch, 32-bit integers as bytes, as a row for each example."""
    values = batch.column("features").to_pylist()
    return np.frombuffer(b"".join(values), np.int32).reshape(len(values), -1)


def quantile_cuts(examples: DataFrame) -> list[np.ndarray]:
    """For each feature the values that cut all examples into about equal parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            weights = batch.column("n").to_numpy(zero_copy_only=False)
            for feature, column in enumerate(feature_matrix(batch).T):
                values, places = np.unique(column, return_inverse=True)
                counts = np.bincount(places, weights).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"feature": pa.array([feature] * len(values), pa.int32()), "value": pa.array(values, pa.int32()), "n": pa.array(counts)})

    counted = examples.mapInArrow(count, "feature int, value int, n long").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    cuts = []
    for _, rows in counted.toPandas().sort_values(["feature", "value"]).groupby("feature"):
        values, below = rows["value"].to_numpy(), np.cumsum(rows["n"].to_numpy())
        places = np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)
        # Nothing lies above the largest value.
        cuts.append(np.unique(values[places[places < len(values) - 1]]))
    return cuts


class BoostedTrees:
    """Trees of two levels, fitted to the logistic loss on features cut at quantiles."""

    def __init__(self, examples: DataFrame):
        """`examples` has `features`, `n` examples that share them, and how many of these are `positive`."""
        total = examples.agg(F.sum("positive").alias("positive"), F.sum("n").alias("n")).first()
        share = float(np.clip(total["positive"] / total["n"], 1e-3, 1 - 1e-3))
        self._base, self._trees = float(np.log(share / (1 - share))), []
        cuts = quantile_cuts(examples)
        splits = [(f, int(cut)) for f, column_cuts in enumerate(cuts) for cut in column_cuts]
        for _ in range(ROUNDS if splits else 0):
            above, whole = self._sums(examples, cuts, None)
            root = splits[self._best(above[0], whole[0])]
            above, whole = self._sums(examples, cuts, root)
            tree = [root]
            for side in (0, 1):
                leaf = self._best(above[side], whole[side])
                upper = above[side][:, leaf]
                values = [float(RATE * gradient / (weight + 1.0)) for gradient, weight in (whole[side] - upper, upper)]
                tree.append((*splits[leaf], *values))
            self._trees.append(tree)

    def _sums(self, examples: DataFrame, cuts: list[np.ndarray], root: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
        """Gradients and weights above each cut and in all, for the examples on either side of `root`."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            above, whole = np.zeros((2, 2, sum(map(len, cuts)))), np.zeros((2, 2))
            for batch in batches:
                if not batch.num_rows:
                    continue
                features, n = feature_matrix(batch), batch.column("n").to_numpy(zero_copy_only=False)
                share = self.scores(features)
                side = np.zeros(len(n), np.int64) if root is None else (features[:, root[0]] > root[1]).astype(np.int64)
                for kind, values in enumerate((batch.column("positive").to_numpy(zero_copy_only=False) - n * share, n * share * (1 - share))):
                    whole[:, kind] += np.bincount(side, values, 2)
                    at = 0
                    for column, own in zip(features.T, cuts):
                        ranges = np.bincount(np.searchsorted(own, column) + side * (len(own) + 1), values, 2 * (len(own) + 1)).reshape(2, -1)
                        above[:, kind, at:at + len(own)] += ranges[:, :0:-1].cumsum(axis=1)[:, ::-1]
                        at += len(own)
            yield pa.RecordBatch.from_pydict({"above": [above.tobytes()], "whole": [whole.tobytes()]})

        rows = examples.mapInArrow(add_up, "above binary, whole binary").collect()
        return (sum(np.frombuffer(row["above"]) for row in rows).reshape(2, 2, -1), sum(np.frombuffer(row["whole"]) for row in rows).reshape(2, 2))

    @staticmethod
    def _best(above: np.ndarray, whole: np.ndarray) -> int:
        (g, h), (rest_g, rest_h) = above, whole[:, None] - above
        gain = g**2 / (h + 1.0) + rest_g**2 / (rest_h + 1.0)
        # Splits that are equally good differ in their last digits with the order of adding up; the first of them is taken.
        return int(np.argmax(gain >= gain.max() * (1 - 1e-9)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is positive."""
        total = np.full(len(features), self._base)
        for (feature, cut), *leaves in self._trees:
            values = [np.where(features[:, f] > c, high, low) for f, c, low, high in leaves]
            total += np.where(features[:, feature] > cut, values[1], values[0])
        return 1 / (1 + np.exp(-total))
