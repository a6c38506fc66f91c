"""Mined negatives against all scores, and how many scores the bounds leave to compute."""

import math
import random

import numpy as np
import pytest

from tripforge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, rank string, score string"


def _clustered(rng, n, width=8):
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    return [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(n)]


def _plain(rows, positives, negatives, window):
    """All scores of every anchor; rows are (id, label, vector)."""
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, of == label) for i, of, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and window[0] * -score <= 100 * -s[0] <= window[1] * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("positives, negatives, window", [(5, 10, (30, 90)), (2, 3, (60, 100))])
def test_negatives_match_all_scores(spark, monkeypatch, positives, negatives, window):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rng = random.Random(8)
    rows = [(i, vector, rng.randrange(4), "x", "y", "z") for i, vector in enumerate(_clustered(rng, 180))]
    rows += [(i, rows[20][1], i % 3, "x", "y", "z") for i in range(300, 330)]
    odd = [(400, None, 1), (410, [None] * 8, 1), (420, [math.nan] * 8, 1), (430, [math.inf] * 8, 1), (440, [0.5] * 8, None), (None, [0.5] * 8, 1), (450, [0.5, 0.5], 2), (460, [], 2), (470, [0.1] * 8, 9)]
    rows += [(*row, "x", "y", "z") for row in odd]
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    whole = sorted((row.vec_id, row.label, row.vector) for row in vectors.collect())
    assert {row[0] for row in whole} == {*range(180), *range(300, 330), 450, 460, 470}
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), positives, negatives, window)
    assert sorted(map(tuple, got.collect())) == _plain(whole, positives, negatives, window)


def test_bounds_hold_and_spare_scores():
    rng = random.Random(2)
    vectors = (np.array(_clustered(rng, 600)) * 256).astype(np.int64)
    tree = hard_negatives.AnchorTree(vectors[:60])
    exact = vectors[:60] @ vectors.T
    least = np.sort(exact, 1)[:, -20]
    computed = 0

    def wanted(anchor, low, high):
        assert (low <= exact[anchor]).all() and (exact[anchor] <= high).all()
        return high >= least[anchor]

    for anchor, places, scores in tree.scores(vectors, wanted):
        assert (scores == exact[anchor, places]).all()
        assert set(np.flatnonzero(exact[anchor] >= least[anchor])) <= set(places)
        computed += len(places)
    assert computed < exact.size / 2


def test_no_vectors(spark):
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0
