"""Exact top-k search by inner product, in two passes over the vectors.

The components of the vectors are split into slices, each a source of partial
scores. First, every task takes the vectors with its best partial scores of each
slice, which gives each query a cutoff that its k-th best score cannot fall
below. The cutoffs are broadcast, and the second pass collects only vectors that
reach them. Both passes compute all scores in full, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.storage import written
from tripforge.session import ship_package

#: Results of each query, slices of the components, and factor of the rounding to integers.
NEAREST, SLICES, SCALE = 20, 2, 64
#: Queries that are broadcast at a time; with 1024 components they take 32 MB.
QUERY_BLOCK = 4096
#: Vectors compared with the queries at a time.
VECTOR_BLOCK = 2048

_RESULT = "query long, query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector): components as floor(64 x); rows with a null id, vector or component, or one not finite, go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


class _Scores:
    """Partial scores of the queries with blocks of vectors; floats where they are exact, else integers."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray):
        self.ids, self._queries = ids, queries
        self._largest = int(np.abs(queries).max(initial=0))
        self._cuts = np.array_split(np.arange(queries.shape[1]), SLICES)

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Vector ids, and for each slice the scores as (query, vector)."""
        width = self._queries.shape[1]
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(at, VECTOR_BLOCK)
                column = part.column("vector")
                lengths = np.diff(column.offsets.to_numpy())
                vectors = np.zeros((part.num_rows, width), np.int64)
                inside = np.arange(width) < lengths[:, None]
                vectors[inside] = column.flatten().to_numpy()
                top = self._largest * int(np.abs(vectors).max(initial=0)) * width
                kind = np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64
                queries, vectors = self._queries.astype(kind), vectors.astype(kind)
                yield part.column("vec_id").to_numpy(), [queries[:, cut] @ vectors[:, cut].T for cut in self._cuts]


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, nearest: int) -> np.ndarray:
    """Positions of the `nearest` best entries of each query row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    start = np.r_[0, np.flatnonzero(rows[1:] != rows[:-1]) + 1]
    place = np.arange(len(rows)) - np.repeat(start, np.diff(np.r_[start, len(rows)]))
    return order[place < nearest]


def _searcher(shared, nearest: int, cutoffs=None):
    """First pass without `cutoffs`, second with them; each task returns `nearest` entries a query at most."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scores(*shared.value)
        found = [np.empty(0, np.int64)] * 3
        for ids, partial in scorer.blocks(batches):
            total = sum(partial[1:], partial[0])
            allowed = scorer.ids[:, None] != ids
            if cutoffs is None:
                chosen = np.zeros(total.shape, bool)
                for scores in partial:
                    best = np.argpartition(-scores, min(nearest, len(ids)) - 1, axis=1)[:, :nearest]
                    np.put_along_axis(chosen, best, True, axis=1)
            else:
                least = cutoffs.value[:, None]
                chosen = total >= least
            rows, columns = np.nonzero(chosen & allowed)
            new = [rows, ids[columns], total[rows, columns].astype(np.int64)]
            found = [np.concatenate(pair) for pair in zip(found, new)]
            if len(found[0]):
                keep = _best(*found, nearest)
                found = [values[keep] for values in found]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (found[0], scorer.ids[found[0]], found[1], found[2])], names=["query", "query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The `nearest` best vectors of each query: query_id, rank, vec_id, score.

    Both sides are (vec_id, vector of longs); a vector with the query's own id
    takes no part, ties go to the smaller id, and missing components count as
    zero. Repeated query rows each get their results. Queries are taken in
    blocks of bounded size; no query or no vector gives no row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    results = []
    rows = queries.select("vec_id", "vector").toLocalIterator()
    while block := [row for _, row in zip(range(QUERY_BLOCK), rows)]:
        matrix = np.zeros((len(block), max(width, *(len(row.vector) for row in block), 0)), np.int64)
        for i, row in enumerate(block):
            matrix[i, :len(row.vector)] = row.vector
        shared = spark.sparkContext.broadcast((np.array([row.vec_id for row in block]), matrix))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        sure = vectors.mapInArrow(_searcher(shared, nearest), _RESULT).withColumn("rank", place).where(F.col("rank") == nearest)
        least = np.full(len(block), np.iinfo(np.int64).min // (2 * SLICES), np.int64)
        for row in sure.select("query", "score").collect():
            least[row.query] = row.score
        cutoffs = spark.sparkContext.broadcast(least)
        entries = vectors.mapInArrow(_searcher(shared, nearest, cutoffs), _RESULT)
        results.append(written(entries.withColumn("rank", place).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = written(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
