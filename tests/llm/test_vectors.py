"""Top-k search against all scores, with ties, odd vectors and no vectors."""

import math
import random

from tripforge.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def test_nearest_vectors_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 16)
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)], "x") for i in range(100)]
    rows += [(i, rows[7][1], "x") for i in range(200, 240)]
    rows += [(300, None, "x"), (320, [None] * 6, "x"), (340, [math.nan] * 6, "x"), (360, [math.inf] * 6, "x"), (None, [0.5] * 6, "x"), (380, [0.5, 0.5], "x"), (400, [], "x")]
    table = vector_search.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    whole = {row.vec_id: row.vector for row in table.collect()}
    assert set(whole) == {*range(100), *range(200, 240), 380, 400}
    got = {}
    for row in vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 7).collect():
        got.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], vector)), i) for i, vector in whole.items() if i != query)
        assert sorted(got[query]) == [(n, i, -score) for n, (score, i) in enumerate(scores[:7], 1)]


def test_no_vectors(spark):
    table = vector_search.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_search.nearest_vectors(table, table).count() == 0
