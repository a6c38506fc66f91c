"""Token files: documents as independent zstandard frames with a seek table at the end.

Layout of a file, readable by any zstandard decoder:

    frame per document      the ids, little-endian, 2 or 4 bytes each
    directory frame         id width, then document ids, presence flags and token counts
    skippable frame         the seek table: compressed size, size and checksum of each
                            frame, then the frame count, a descriptor and a magic number

A reader fetches the tail, then only the frames of the documents it wants; the
checksum of each is verified when it is read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.memory import forgetful
from tripforge.llm.storage import written
from tripforge.llm.text import documents, read_text, tokenizer_file, word_tokenizer
from tripforge.session import shared_folder, ship_package
from tripforge.sources.locations import AtomicWriter, file_system

#: Magic numbers of the public seekable format: the skippable frame and the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Flag of the descriptor byte: every entry has a checksum.
WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


class TokenFileWriter:
    """Writes documents to an open binary stream; call `close` at the end."""

    def __init__(self, stream, wide: bool = False):
        self._stream, self._type = stream, np.dtype("<u4" if wide else "<u2")
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int | None] = []
        self._counts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_id)
        self._counts.append(len(ids))
        self._frame(ids.astype(self._type).tobytes())

    def _frame(self, data: bytes) -> None:
        frame = self._compress(data)
        self._stream.write(frame)
        self._entries.append((len(frame), len(data), _checksum(data)))

    def close(self) -> None:
        present = np.array([doc_id is not None for doc_id in self._doc_ids], np.uint8)
        doc_ids = np.array([doc_id or 0 for doc_id in self._doc_ids], "<i8")
        self._frame(bytes([self._type.itemsize]) + doc_ids.tobytes() + present.tobytes() + np.array(self._counts, "<u8").tobytes())
        table = np.array(self._entries, _ENTRY).tobytes()
        table += struct.pack("<IBI", len(self._entries), WITH_CHECKSUMS, SEEKABLE)
        self._stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFile:
    """Random access to the documents of an open token file."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        frames, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        length = frames * _ENTRY.itemsize
        self._entries = np.frombuffer(source.read_at(length, size - 9 - length), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        directory, n = self._read(frames - 1), frames - 1
        self._type = np.dtype(f"<u{directory[0]}")
        doc_ids = np.frombuffer(directory, "<i8", n, 1)
        present = np.frombuffer(directory, np.uint8, n, 1 + 8 * n)
        self.doc_ids = [int(i) if there else None for i, there in zip(doc_ids, present)]
        self.counts = np.frombuffer(directory, "<u8", n, 1 + 9 * n).astype(np.int64)

    def _read(self, frame: int) -> bytes:
        packed, size, check = (int(x) for x in self._entries[frame])
        data = zstandard.ZstdDecompressor().decompress(self._source.read_at(packed, int(self._starts[frame])), max_output_size=size)
        if _checksum(data) != check:
            raise ValueError(f"frame {frame} of a token file is damaged")
        return data

    def tokens(self, number: int) -> np.ndarray:
        """Ids of the document at a position of `doc_ids`; no other document is decompressed."""
        return np.frombuffer(self._read(number), self._type).astype("<u4")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write documents to token files in ascending order of doc_id, in file order.

    Returns one row per file: its number, path, documents and tokens, and
    `start`, the tokens of all files before it. Null texts are empty, a null
    doc_id comes first, and repeated ids keep all their rows, ordered by text.
    An empty table gives no file. Each file appears whole or not at all.
    """
    ship_package(docs.sparkSession)
    definition = read_text(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    @forgetful
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        number = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/tokens-{number:06d}.zst"
        rows = tokens = 0
        with AtomicWriter(path) as stream:
            writer = TokenFileWriter(stream, wide=tokenizer.vocabulary_size > 1 << 16)
            while first is not None:
                for doc_id, found in zip(first.column("doc_id").to_pylist(), tokenizer.encode_all(first.column("text"))):
                    ids = np.frombuffer(found + end, "<u4")
                    writer.add(doc_id, ids)
                    rows, tokens = rows + 1, tokens + len(ids)
                first = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "documents": [rows], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "number long, path string, documents long, tokens long"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files that `write_token_files` lists, read back from them.

    `start` counts the tokens of all documents before it, over all files.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                filesystem, inner = file_system(path)
                with filesystem.open_input_file(inner) as source:
                    file = TokenFile(source)
                    checks = [zlib.crc32(file.tokens(i).tobytes()) for i in range(len(file.doc_ids))]
                starts = start + np.cumsum(file.counts) - file.counts
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pd.array(file.doc_ids, "Int64"), "start": starts, "n_tokens": file.counts, "ids_crc32": checks,
                }), _READ, preserve_index=False)

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


_READ = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to token files and list its documents as the files hold them."""
    folder = shared_folder(spark, "token-files")
    return read_token_files(write_token_files(documents(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json")))
