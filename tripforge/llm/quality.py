"""Quality rules: fixed limits first, then robust outliers among the documents of a language and source.

Each document becomes a vector of transformed text statistics. Per language and
source, the minimum covariance determinant estimator finds the centre and
scatter of the most concentrated three quarters of the documents, so junk does
not shape what counts as usual. Documents too far from the centre in
Mahalanobis distance are rejected. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.storage import written
from tripforge.llm.text import BLANKS, documents, row_key

#: Words of a window; a window found twice counts as repetition.
WINDOW = 5
#: Fixed limits: fewest words, and most repeated words in percent.
FEWEST_WORDS, MOST_REPEATED = 10, 20
#: Passing documents that a language and source needs for an estimate of its own. Smaller
#: groups are judged by that of their whole language, and small languages by that of the corpus.
OWN_ESTIMATE = 100
#: Share of a group that the estimate rests on, and the factor that makes the covariance of
#: that central share right for normal data in four dimensions.
CORE_SHARE, CONSISTENCY = 0.75, 1.485
#: Concentration steps; each lowers the determinant of the covariance.
STEPS = 3
#: Squared distance beyond which a document is rejected: one normal document in twenty thousand.
FARTHEST = 25.0
#: Smallest standard deviation assumed of each statistic, so that a group that shows none of
#: something does not reject a document for a trace of it.
STATISTICS = {"word_length": 0.12, "symbols": 0.07, "repeated_lines": 0.5, "repeated_words": 0.12}


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, also where `body` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(windows: Column) -> Column:
    """Words that lie in a window whose hash stands at two or more places."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        same = lambda row, i: (row["h"] == F.get(rows, i - 1)["h"]) | (row["h"] == F.get(rows, i + 1)["h"])
        return F.array_sort(F.array_compact(F.transform(rows, lambda row, i: F.when(same(row, i), row["i"]))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(_bind(placed, repeated), covered))


def _repeated_words(words: Column) -> Column:
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    return _bind(_bind(hashes, windows), _covered_words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every row's whole text, with `base_failed` by the fixed limits; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    split = docs.select(
        "doc_id", "lang", "source", row_key().alias("row_key"), F.length(text).alias("length"), F.split(text, f"[{BLANKS}]").alias("parts"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    )
    counted = split.select(
        "doc_id", "lang", "source", "row_key", F.size(F.array_remove("parts", "")).cast("long").alias("n_words"),
        (F.col("length") - F.size("parts") + 1).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        _repeated_words(F.array_remove("parts", "")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _vector() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def _pooled(stats: DataFrame) -> DataFrame:
    """Add `pool`, the group whose estimate judges a row, and the row's `own_pool` and `language_pool`."""
    own = F.xxhash64(F.lit(2), F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")
    language = F.xxhash64(F.lit(1), F.col("lang").isNull(), "lang")
    keyed = stats.withColumns({"own_pool": own, "language_pool": language})
    passing = keyed.where("not base_failed").groupBy("own_pool", "language_pool").agg(F.count("*").alias("n"))
    large = lambda name: passing.groupBy(name).agg(F.sum("n").alias("n")).where(F.col("n") >= OWN_ESTIMATE).select(name, F.lit(True).alias(f"{name}_large"))
    joined = keyed.join(large("own_pool"), "own_pool", "left").join(large("language_pool"), "language_pool", "left")
    pool = F.when(F.col("own_pool_large"), F.col("own_pool")).when(F.col("language_pool_large"), F.col("language_pool")).otherwise(F.lit(0))
    return joined.withColumn("pool", pool).drop("own_pool_large", "language_pool_large")


def _learned_from(vectors: DataFrame) -> DataFrame:
    """(pool, statistics): every passing row once for each pool it belongs to, of the pools that judge any row."""
    pools = F.explode(F.array("own_pool", "language_pool", F.lit(0).cast("long"))).alias("pool")
    return vectors.where("not base_failed").select(pools, *STATISTICS).join(F.broadcast(vectors.select("pool").distinct()), "pool", "left_semi")


def _distance() -> Column:
    """Squared Mahalanobis distance to the joined estimate, by forward substitution in its Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, earlier in enumerate(solved):
            rest = rest - F.col(f"root_{i}_{j}") * earlier
        solved.append(rest / F.col(f"root_{i}_{i}"))
    return sum((value * value for value in solved[1:]), solved[0] * solved[0])


def _with_factor(estimate: DataFrame) -> DataFrame:
    """Add the Cholesky factor root_i_j of the covariances cov_i_j, each variance raised by its floor."""
    for i, floor in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            rest = F.coalesce(f"cov_{i}_{j}", F.lit(0.0)) * CONSISTENCY + (floor**2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            estimate = estimate.withColumn(f"root_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"root_{j}_{j}"))
    return estimate


def _estimates(vectors: DataFrame) -> DataFrame:
    """Centre and scatter of each pool, by concentration steps from its medians and quartiles."""
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(STATISTICS)]
    start = vectors.groupBy("pool").agg(*quartiles)
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    names = list(STATISTICS)
    estimate = written(_with_factor(start.select(
        "pool", *[F.get(f"q_{i}", F.lit(1)).alias(f"mean_{i}") for i in range(len(names))],
        *[(((F.get(f"q_{i}", F.lit(2)) - F.get(f"q_{i}", F.lit(0))) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}") for i, j in pairs])))
    for _ in range(STEPS):
        near = vectors.join(F.broadcast(estimate), "pool").select("pool", *names, _distance().alias("distance"))
        limits = near.groupBy("pool").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = near.join(F.broadcast(limits), "pool").where("distance <= limit")
        estimate = written(_with_factor(core.groupBy("pool").agg(
            *[F.mean(name).alias(f"mean_{i}") for i, name in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs])))
    return estimate


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, `base_failed` and `kept` of every row of `docs` (doc_id, text, lang, source).

    Null and empty texts fail the fixed limits. Documents whose language or
    source is null form groups of their own. With no passing document to learn
    from, the fixed limits alone decide. Repeated rows get the same verdict.
    """
    stats = written(_pooled(written(text_statistics(docs))))
    vectors = stats.withColumns(_vector())
    estimate = _estimates(written(_learned_from(vectors)))
    judged = vectors.join(F.broadcast(estimate), "pool", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance", "row_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document of the corpus."""
    return judge_quality(documents(spark, tables_dir))
