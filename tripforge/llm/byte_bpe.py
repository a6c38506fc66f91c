"""Byte-level BPE: encodes texts by ranked merges and decodes ids to the same bytes.

A text is split by the pattern of the vocabulary. Each distinct word is encoded
once per Python worker: a fold over its bytes merges the pair of the lowest rank
until no pair has one. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.text import documents, tokenizer_file
from tripforge.session import ship_package

#: White space as Unicode defines it; Python's own class has four control characters more.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern that belongs to the rank files.
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words with the blank before them, and white space; no piece reaches over their borders.
_WORD = re.compile(rf"[{_SPACE}]+(?![^{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]")
#: Distinct words that a Python worker remembers, and the longest of them.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 800_000, 100
_ASCII_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _split(word: str) -> list[str]:
    """Pieces of a word; letters with ASCII marks behind them need no pattern."""
    core = word.rstrip(_ASCII_MARKS)
    if core.removeprefix(" ").isalpha():
        return [core, word[len(core):]] if len(core) < len(word) else [core]
    return _PIECE.findall(word)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as handle:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in handle if line.strip())}


class ByteBpe:
    """Encodes and decodes with a map from byte strings to ranks; a rank is also the id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._names = {rank: str(rank) for rank in self._tokens}
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        words = _WORD.findall(text)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known, long_words = self._known, {}
        for word in set(words).difference(known):
            ids = tuple(chain.from_iterable(map(self._encode_piece, _split(word))))
            (known if len(word) <= LONGEST_REMEMBERED else long_words)[word] = ids
        if long_words:
            known = {word: long_words.get(word) or known[word] for word in set(words)}
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece; a word with and without a mark behind it shares them."""
        ids = self._known.get(piece)
        if ids is None:
            ids = tuple(self.merge(piece.encode()))
            if len(piece) <= LONGEST_REMEMBERED:
                self._known[piece] = ids
        return ids

    def text_of(self, ids: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self._names.__getitem__, ids))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: merges the leftmost pair of the lowest rank, again and again."""
        ranks = self._ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONGEST_REMEMBERED:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = len(ranks)
        pairs = [ranks.get(left + right, none) for left, right in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for a piece of any length, with a heap of pairs and links between parts."""
        from heapq import heapify, heappop, heappush

        ranks, n = self._ranks, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapify(heap)
        alive = bytearray(b"\1") * n
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not alive[start] or middle >= n or ends[middle] != end:
                continue
            alive[middle], ends[start] = 0, end
            if end < n:
                before[end] = start
                if (joined := piece[start:ends[end]]) in ranks:
                    heappush(heap, (ranks[joined], start, ends[end]))
            left = before[start]
            if left >= 0 and (joined := piece[left:end]) in ranks:
                heappush(heap, (ranks[joined], left, end))
        return [ranks[piece[i:ends[i]]] for i in range(n) if alive[i]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _held_encoders(digest: str) -> list[ByteBpe]:
    """Holds the encoder of one rank file for this Python worker, so that tasks share its known words."""
    return []


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null text is read as the empty one, which has no id.
    """
    ship_package(docs.sparkSession)
    table = read_ranks(ranks_path)
    digest = hashlib.sha256(repr(table).encode()).hexdigest()
    ranks = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _held_encoders(digest)
        if not held:
            held.append(ByteBpe(ranks.value))
        bpe = held[0]
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(bpe.text_of(ids).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every document, and of the text that they decode to."""
    return round_trip(documents(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
