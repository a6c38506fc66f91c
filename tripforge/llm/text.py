"""Shared pieces of the corpus operators: words, row keys, tokenization and Arrow columns."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.memory import memory

#: Words are runs of anything but these six ASCII blanks, as `bytes.split()` splits them.
BLANKS = r"\x20\x09-\x0D"
#: Words longer than this are encoded each time instead of being remembered.
LONGEST_REMEMBERED = 100
#: Distinct words remembered during a task, about 60 MB; beyond it the memory starts anew.
REMEMBERED_WORDS = 250_000

_ASCII_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A key of the pair (id, text), equal only for rows that repeat both.

    Ids can be null or stand on several rows, so decisions about a row are
    joined back by this key together with the id.
    """
    return F.xxhash64(F.col(id_column).isNull(), F.col(id_column), F.col(text_column))


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes, with null read as the empty text."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as handle:
        return handle.read()


class WordTokenizer:
    """Encodes text with a BPE tokenizer that drops white space, a distinct word at a time.

    Such a tokenizer encodes each blank-separated word on its own, so the ids
    of a text are those of its words in a row. Words repeat, and looking one up
    is far cheaper than merging it again.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = memory()
        self._merge = self._tokenizer.model.tokenize
        self._byte_names = _byte_names()

    def encode(self, text: bytes) -> bytes:
        """Ids of `text` as little-endian unsigned 32-bit integers."""
        words = text.split()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        long_words = {}
        for word in set(words).difference(known):
            if len(word) <= LONGEST_REMEMBERED:
                known[word] = self._encode_word(word.decode())
            else:
                long_words[word] = self._encode_word(word.decode())
        if long_words:
            return b"".join([known.get(word) or long_words[word] for word in words])
        return b"".join([known[word] for word in words])

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What `encode` gives for each text, with null read as the empty text.

        Each distinct word of all texts together is encoded once, and words that differ only
        in case or in the marks at their end are merged once.
        """
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        merged: dict[str, bytes] = {}
        ids = np.array([self._encode_word(word, merged) for word in words.dictionary.to_pylist()], object)
        places = words.indices.to_numpy()
        for start, end in pairwise(split.offsets.to_pylist()):
            yield b"".join(ids[places[start:end]].tolist())

    def _encode_word(self, word: str, merged: dict[str, bytes] | None = None) -> bytes:
        """Ids of a word; `merged` holds those of lower-case words without marks and gets new ones."""
        core = word.rstrip(_ASCII_MARKS)
        lowered = core.lower() if core.isascii() else normalize("NFC", core).lower()
        # Some letters turn into a letter and a mark, which end a piece like any other mark.
        # A capital sigma has two small forms, which only the tokenizer tells apart as it was trained.
        if not lowered.isalpha() or "Σ" in core:
            return _pack(self._tokenizer.encode(word, add_special_tokens=False).ids)
        # Letters end a piece wherever an ASCII mark follows, so both sides stand alone.
        ids = None if merged is None else merged.get(lowered)
        if ids is None:
            name = lowered if lowered.isascii() else lowered.encode().decode("latin-1").translate(self._byte_names)
            ids = _pack([token.id for token in self._merge(name)])
            if merged is not None:
                merged[lowered] = ids
        return ids + self._marks(word[len(core):]) if len(core) < len(word) else ids

    def _marks(self, marks: str) -> bytes:
        key = marks.encode()
        if key not in self._known:
            self._known[key] = _pack(self._tokenizer.encode(marks, add_special_tokens=False).ids)
        return self._known[key]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(definition)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_names() -> dict[int, str]:
    """Printable stand-ins of byte-level BPE: printable bytes as they are, the rest from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}
