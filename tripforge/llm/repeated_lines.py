"""Drops lines that many documents share, such as menus, notices and licence lines.

Every line becomes a row of its hash, document and position. The rows are dealt by
ranges of hash and document and sorted by position, so that a task streams past the
first occurrence of a line in each document and counts them. A line that fills
several ranges is counted in each, and the counts are added up. No text is moved to
find the lines: the result is a small bitmap of kept lines for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.storage import written
from tripforge.llm.text import as_bytes, documents, row_key
from tripforge.session import ship_package

#: Documents that must share a line, and the length in code points from which a line counts.
FEWEST_DOCUMENTS, SHORTEST = 10, 1

_LINE = "high long, low long, doc_id long, row_key long, place int"
_ORDER = ["high", "low", "doc_id", "row_key", "place"]


def line_key(line: bytes) -> bytes:
    """What two lines must share to be the same: the line without outer ASCII blanks, A-Z in lower case."""
    return line.strip().lower()


def _line_hashes(shortest: int) -> Callable:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, places, lines = [], [], []
            for text in as_bytes(batch, "text"):
                keys = [line_key(line) for line in text.split(b"\n")]
                long_enough = [place for place, key in enumerate(keys) if len(key.decode()) >= shortest]
                digests += [xxhash.xxh3_128_digest(keys[place]) for place in long_enough]
                places += long_enough
                lines.append(len(long_enough))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owner = pa.array(np.repeat(np.arange(len(lines)), lines))
            yield pa.RecordBatch.from_arrays([
                pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(owner), batch.column("row_key").take(owner), pa.array(places, pa.int32()),
            ], names=_ORDER)

    return hashed


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column; the first does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return changed


def _stream_shared(fewest: int) -> Callable:
    """Of the sorted lines of one range, those in `fewest` documents or more.

    The first and the last line may go on in other ranges. For each of them a row
    without a place gives its documents here, and if these are too few, its rows
    come with `documents` 0 as undecided.
    """

    def rows(columns: list[np.ndarray], documents: int | None) -> pa.RecordBatch:
        n = len(columns[0])
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([documents] * n, pa.int32())], names=[*_ORDER, "documents"])

    def count(line: tuple[int, int], found: int) -> pa.RecordBatch:
        values = [*line, None, None, None, found]
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=[*_ORDER, "documents"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        found = 0
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows without an id differ from those with id 0 by their key.
            columns = [batch.column(name).fill_null(0).to_numpy() for name in _ORDER]
            going_on = last == (columns[0][0], columns[1][0]) and waiting is None
            if waiting is not None:
                columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
            new_line = _changes(*columns[:2])
            line = np.cumsum(new_line) - 1
            counts = np.bincount(line, _changes(*columns[:4])).astype(np.int64)
            if going_on:
                counts[0] += fewest
            shared = counts[line] >= fewest
            if shared.any():
                yield rows([column[shared] for column in columns], None)
            starts = np.flatnonzero(new_line)
            first = first or (int(columns[0][0]), int(columns[1][0]))
            if first == (columns[0][0], columns[1][0]):
                if counts[0] >= fewest:
                    yield count(first, fewest)
                elif len(starts) > 1:
                    yield count(first, int(counts[0]))
                    yield rows([column[:starts[1]] for column in columns], 0)
            last, found = (int(columns[0][-1]), int(columns[1][-1])), int(counts[-1])
            waiting = [column[starts[-1]:] for column in columns] if found < fewest else None
        if last:
            yield count(last, found)
            if waiting is not None:
                yield rows(waiting, 0)

    return stream


def _bitmaps(dropped: pd.Series) -> pd.Series:
    def packed(places: np.ndarray) -> bytes:
        kept = np.ones((int(places.max()) // 8 + 1) * 8, bool)
        kept[places] = False
        return zlib.compress(np.packbits(kept).tobytes())

    return dropped.map(packed)


def kept_places(keep: bytes | None, lines: int) -> np.ndarray:
    """Whether each of a document's lines stays, by its bitmap; lines beyond its end do."""
    kept = np.ones(lines, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:lines]
        kept[:len(bits)] = bits
    return kept


def keep_maps(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, row_key, keep): which lines stay, for each document that loses some.

    `keep` is a zlib-compressed bitmap, most significant bit first, with 0 for a
    dropped line; a document may have more lines than its bitmap, and they stay. Lines
    of `shortest` code points or more that `fewest` documents hold go everywhere. Rows
    that repeat both doc_id and text are one document; rows that share only one of the two
    are different ones, also if doc_id is null. A null or empty text is one empty line.
    Other columns of `docs` are not read.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    lines = written(keyed.mapInArrow(_line_hashes(shortest), _LINE))
    # A line that very many documents hold fills several ranges, as the document is part of the bounds.
    dealt = lines.repartitionByRange(*_ORDER[:4]).sortWithinPartitions(*_ORDER)
    found = written(dealt.mapInArrow(_stream_shared(fewest), f"{_LINE}, documents int"))
    # Only the lines at the bounds of ranges are counted again, two for each range at most.
    across = found.where("place is null").groupBy("high", "low").agg(F.sum("documents").alias("total")).where(F.col("total") >= fewest)
    decided = found.where("documents is null").unionByName(found.where("place is not null and documents = 0").join(across.drop("total"), ["high", "low"], "left_semi"))
    return decided.groupBy("doc_id", "row_key").agg(F.collect_set("place").alias("places")).select(
        "doc_id", "row_key", F.pandas_udf(_bitmaps, "binary")("places").alias("keep"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, keep in zip(as_bytes(batch, "text"), batch.column("keep").to_pylist()):
            lines = text.split(b"\n")
            kept = kept_places(keep, len(lines))
            rows.append((b"\n".join([line for line, stays in zip(lines, kept) if stays]), len(lines), len(lines) - int(kept.sum())))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([row[0] for row in rows], pa.binary()).cast(pa.string()),
            pa.array([row[1] for row in rows], pa.int64()), pa.array([row[2] for row in rows], pa.int64()),
        ], names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row of `docs`, without the lines that `keep_maps` drops.

    The lines that stay are unchanged and joined by line breaks; a text can become empty.
    `n_lines` counts the lines before. A null text becomes empty.
    """
    maps = keep_maps(docs, fewest, shortest).select(F.col("doc_id").alias("mapped_id"), F.col("row_key").alias("mapped_key"), "keep")
    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    # Ids are compared where the keys agree; a null id is stored as 0 in the maps.
    same = (F.col("row_key") == F.col("mapped_key")) & (F.coalesce("doc_id", F.lit(0)) == F.col("mapped_id"))
    joined = keyed.join(maps, same, "left").select("doc_id", "text", "keep")
    return joined.mapInArrow(_cut, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of the corpus keeps once shared lines are dropped."""
    kept = drop_shared_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
