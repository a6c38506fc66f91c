"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts that are equal as word sequences form one class and are handled once.
MinHash signatures of the classes are cut into bands; classes that share a band
are candidates. A candidate pair's signatures are compared a batch of hashes at
a time, and the pair is dropped as soon as the posterior probability that its
similarity reaches the threshold is below the chosen miss probability. The
survivors are verified on their full sets of shingles.

Candidates come in two passes, so that a large group of near copies never turns
into all its pairs: first each class of a band meets only the first class
there. Then only classes of one band that are still in different components
meet each other, in blocks of bounded size, and every link found there joins
two components, so that further pairs of the two need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.memory import forgetful
from tripforge.llm.shingles import mixed, run_hashes, word_hashes
from tripforge.llm.storage import written
from tripforge.llm.text import as_bytes, documents, row_key
from tripforge.session import ship_package

SHINGLE = 5
#: Similarity in percent from which two documents are linked, where the caller names none.
THRESHOLD = 85
#: Hashes of a band, and the highest probability that a pair at the threshold shares no band.
ROWS, UNSEEN_PROBABILITY = 5, 5e-7
#: Hashes compared at a time, and the posterior probability below which a pair is dropped.
BATCH, MISS_PROBABILITY = 25, 1e-7
#: Classes of one band that meet in one task.
BLOCK = 500

_PROFILE = "doc_id long, row_key long, class binary, n_shingles long, signature binary"


def band_count(threshold: int) -> int:
    """Bands with which hardly any pair at the threshold goes unseen: 25 for 85 %, 37 for 80 %."""
    return ceil(log(UNSEEN_PROBABILITY) / log(1 - (threshold / 100) ** ROWS)) if threshold < 100 else 1


@lru_cache
def _seeds(hashes: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, (2, hashes), dtype=np.uint64) | np.uint64(1)


@lru_cache
def least_matches(threshold: int, hashes: int, batch: int = BATCH, miss: float = MISS_PROBABILITY) -> list[int]:
    """Fewest equal hashes after each batch with which a pair stays a candidate.

    With a uniform prior, the similarity after m of n equal hashes has a beta
    distribution, whose tail beyond the threshold is a binomial sum.
    """
    t, needed = threshold / 100, []
    for n in range(batch, hashes + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return needed


def plausible(left: np.ndarray, right: np.ndarray, threshold: int) -> np.ndarray:
    """Which rows of two signature matrices may be similar enough, looking at a batch of hashes at a time."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for i, needed in enumerate(least_matches(threshold, left.shape[1])):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[matches[alive] >= needed]
    return alive


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word shingles; a shorter text has its whole sequence as one."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    return np.unique(run_hashes(hashes, min(SHINGLE, len(hashes))) + np.uint64(min(SHINGLE, len(hashes))))


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of each hash function over the shingles, 32 bits of it."""
    factors, offsets = _seeds(hashes)
    low = np.full(hashes, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 256):
        low = np.minimum(low, (shingles[at:at + 256, None] * factors + offsets).min(0))
    return (mixed(low) >> np.uint64(32)).astype("<u4")


def profiles(docs: DataFrame, hashes: int) -> DataFrame:
    """Class, shingle count and signature of every row; a text without words has a null class."""

    @forgetful
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, counts, signatures = [], [], []
            for text in as_bytes(batch, "text"):
                words = text.lower().split()
                shingles = shingle_set(text)
                classes.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                counts.append(len(shingles))
                signatures.append(signature(shingles, hashes).tobytes() if words else None)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row_key"), pa.array(classes, pa.binary()), pa.array(counts, pa.int64()), pa.array(signatures, pa.binary()),
            ], names=["doc_id", "row_key", "class", "n_shingles", "signature"])

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(profile, _PROFILE)


def _band_keys(classes: DataFrame, bands: int) -> DataFrame:
    """(class, number, band): a row for each band of each signature."""
    width = 4 * ROWS
    keys = [F.struct(F.lit(i).alias("number"), F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)).alias("band")) for i in range(bands)]
    return classes.select("class", F.explode(F.array(*keys)).alias("b")).select("class", "b.*")


def _shingle_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """(class, signature, shingles) of the wanted classes, read from one text of each."""

    @forgetful
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text).view(np.int64) for text in as_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("signature"), pa.array(found, pa.list_(pa.int64()))], names=["class", "signature", "shingles"])

    keys = classes.join(wanted, "class", "left_semi").select("class", "signature", "row_key")
    texts = docs.select(row_key().alias("row_key"), "text").join(keys, "row_key").dropDuplicates(["class"])
    return texts.select("class", "signature", "text").mapInArrow(sets, "class binary, signature binary, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough, after the signatures have been compared."""
    side = lambda name: sets.select(F.col("class").alias(name), F.col("signature").alias(f"{name}_signature"), F.size("shingles").alias(f"{name}_n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(batch.num_rows, -1) for c in ("a_signature", "b_signature"))
                yield batch.select(["a", "b"]).take(pa.array(plausible(left, right, threshold)))

    close = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * threshold
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(close)
    survivors = joined.select("a", "b", "a_signature", "b_signature").mapInArrow(compare, "a binary, b binary")
    full = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = survivors.join(full("a"), "a").join(full("b"), "b").withColumn("common", F.size(F.array_intersect("a_set", "b_set")))
    union = F.size("a_set") + F.size("b_set") - F.col("common")
    return both.where(100 * F.col("common") >= threshold * union).select("a", "b")


def _similar(left: np.ndarray, right: np.ndarray, threshold: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= threshold * (len(left) + len(right) - common)


def _link_blocks(key: tuple, group: pa.Table, threshold: int) -> pa.Table:
    """Links between the components of two blocks of a band; each link found joins its components at once."""
    i, j, number = (key[k].as_py() for k in (1, 2, 3))
    own, classes = group["own"].to_numpy(), group["class"].to_pylist()
    component = np.unique(np.array(group["component"].to_pylist(), object), return_inverse=True)[1]
    signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), "<u4").reshape(group.num_rows, -1)
    bands = signatures.reshape(group.num_rows, -1, ROWS)
    shingles = group["shingles"].combine_chunks()
    full = lambda row: shingles[row].values.to_numpy()
    links = []
    for row in np.flatnonzero(own == i):
        others = np.flatnonzero((own == j) & (component != component[row]))
        others = others[plausible(signatures[np.full(len(others), row)], signatures[others], threshold)]
        # A pair that also shares an earlier band is compared there.
        others = others[~(bands[others, :number] == bands[row, :number]).all(2).any(1)]
        for other in others:
            if component[other] != component[row] and _similar(full(row), full(other), threshold):
                links.append((classes[row], classes[other]))
                component[component == component[other]] = component[row]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _across_components(bands: DataFrame, sets: DataFrame, components: DataFrame, threshold: int) -> DataFrame:
    """Links between classes that share a band but no component yet."""
    labelled = bands.join(components, F.col("class") == F.col("node"), "left").select("number", "band", "class", F.coalesce("component", "class").alias("component"))
    mixed_bands = labelled.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = labelled.join(mixed_bands.select("band", "n"), "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sets, "class")
    members = members.select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "number", "own", "class", "component", "signature", "shingles")

    def link(key: tuple, group: pa.Table) -> pa.Table:
        return _link_blocks(key, group, threshold)

    return members.groupBy("band", "i", "j", "number").applyInArrow(link, "a binary, b binary")


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Component of every row of `docs` (doc_id, text), and whether the row is the one to keep.

    Documents are linked from a Jaccard similarity of `threshold` percent of their
    5-word shingles on; `component_id` is the smallest doc_id reachable over links.
    Null texts and texts without words link with nothing and are kept. Rows
    that repeat a doc_id and text share its verdict. An empty table gives no row.
    """
    ship_package(docs.sparkSession)
    n_bands = band_count(threshold)
    rows = written(profiles(docs, n_bands * ROWS))
    classes = written(rows.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("row_key", "n_shingles", "signature"), "row_key").alias("one"))
        .select("class", "first_id", "one.*"))
    shared = _band_keys(classes, n_bands)
    first = shared.groupBy("band").agg(F.min("class").alias("a"), F.count("*").alias("n")).where("n > 1")
    bands = written(shared.join(first.select("band", "a"), "band").select("number", "band", "class", "a"))
    sets = written(_shingle_sets(bands.select("class").distinct(), classes, docs))
    links = written(_verified(bands.where("a != class").select("a", F.col("class").alias("b")).distinct(), sets, threshold))
    more = written(_across_components(bands, sets, connected_components(links), threshold))
    components = connected_components(links.unionByName(more))
    ids = classes.select("class", "first_id").join(components, F.col("class") == F.col("node"), "left")
    ids = ids.select("class", "first_id", F.coalesce("component", "class").alias("component"))
    least = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = ids.join(least, "component").select("class", "component_id")
    joined = rows.select("doc_id", "row_key", "class", "n_shingles").join(labels, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus."""
    return near_duplicates(documents(spark, tables_dir), 85)
