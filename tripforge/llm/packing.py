"""Packs documents into training sequences of a fixed length, with as few sequences as possible.

Documents become pieces of at most `capacity` tokens. Full pieces fill a
sequence alone. The others are dealt at random into groups that fit one task;
each group is packed by best-fit decreasing, and a lower bound from dual
feasible functions tells whether any packing could use fewer sequences. Groups
that may be improved exchange their pieces and are packed again; each group
keeps what is certified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.memory import forgetful
from tripforge.llm.storage import written
from tripforge.llm.text import as_bytes, documents, read_text, row_key, tokenizer_file, word_tokenizer
from tripforge.session import ship_package

CAPACITY = 2048
#: Pieces packed by one task; enough that a group wastes well under one sequence in a thousand.
PIECES_PER_GROUP = 20_000
#: Times that groups with a gap exchange pieces before their packing is taken as it is.
EXCHANGES = 2

_PIECES = "doc_id long, row_key long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece: the documents' ids, an end id after each, cut only where longer than `capacity`.

    A null or empty text has the end id alone. Repeated rows give repeated pieces.
    """
    definition = read_text(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    @forgetful
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            rows = []
            keys = zip(batch.column("doc_id").to_pylist(), batch.column("row_key").to_pylist(), as_bytes(batch, "text"))
            for doc_id, key, text in keys:
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=_NAMES).astype({"doc_id": "Int64"}), _ARROW, preserve_index=False)

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(cut, _PIECES)


_NAMES = ["doc_id", "row_key", "piece", "start", "length", "ids_crc32"]
_ARROW = pa.schema([(name, pa.int32() if name == "piece" else pa.int64()) for name in _NAMES])


def least_bins(counts: np.ndarray) -> int:
    """A lower bound on the bins that items need; counts[s] items have size s, len(counts) - 1 is the capacity.

    Each threshold t gives a dual feasible function: items over capacity - t
    count as a whole bin, items under t as nothing, the others by their size.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    items, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    best = -(-int(volume[-1]) // capacity)
    for t in range(1, capacity // 2 + 1):
        large = items[-1] - items[capacity - t]
        middle = volume[capacity - t] - volume[t - 1]
        best = max(best, int(large) + -(-int(middle) // capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins: longest first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with r tokens of room exists
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = number, capacity - room
        if room > size:
            by_room[room - size].append(number)
            rooms |= 1 << (room - size)
    return bins, offsets, opened


def _packer(turn: int, capacity: int):
    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("packing_group").sort_by([(name, "ascending") for name in ("length", "doc_id", "row_key", "piece")])
        lengths = group["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        certified = used <= least_bins(np.bincount(lengths, minlength=capacity + 1))
        number = ((turn << 24) + key[0].as_py() << 32) + bins
        for name, values in (("sequence_id", number), ("offset", offsets), ("certified", np.full(len(bins), certified))):
            group = group.append_column(name, pa.array(values))
        return group

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_group: int = PIECES_PER_GROUP,
                exchanges: int = EXCHANGES) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`.

    An empty input gives an empty result. Sequence numbers are distinct but not consecutive.
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    open_pieces = pieces.where(F.col("length") < capacity)
    results = [full]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed_type = f"{columns}, sequence_id long, offset long, certified boolean"

    for turn in range(exchanges + 1):
        count = open_pieces.count()
        if not count:
            break
        groups = -(-count // pieces_per_group)

        dealt = open_pieces.withColumn("packing_group", F.pmod(F.xxhash64("row_key", "piece", F.lit(turn)), F.lit(groups)))
        packed = written(dealt.groupBy("packing_group").applyInArrow(_packer(turn, capacity), packed_type))
        last = turn == exchanges or groups == 1
        results.append((packed if last else packed.where("certified")).drop("certified"))
        if last:
            break
        open_pieces = packed.where("not certified").drop("sequence_id", "offset", "certified")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its sequence and its place there."""
    ship_package(docs.sparkSession)
    return pack_pieces(written(cut_documents(docs, tokenizer_path, capacity)), capacity).drop("row_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document of the corpus in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
