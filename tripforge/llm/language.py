"""Language identification by known words, backing off to character n-grams.

A word that the training texts know is scored by its log frequency in each
language. An unknown word is scored by its longest character n-grams that are
known; when none of one length is, the next shorter length is tried.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.text import documents, row_key
from tripforge.session import ship_package

UNDETERMINED = "und"
#: Labelled documents that each language gives to the training, about; a language with fewer gives all.
DOCUMENTS_PER_LANGUAGE = 2_000
#: Words, and n-grams of each length, that the model keeps: the most frequent of the training texts.
VOCABULARY, NGRAMS = 100_000, 20_000
LONGEST_NGRAM = 4
#: Texts seen between two clearings of the memory of unknown words.
REMEMBERED_WORDS = 200_000

_WORD = regex.compile(r"\p{L}+")


def pieces(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked; one letter alone has no mark."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words.update((lang, word) for word in _WORD.findall((text or "").lower()))
        counts: Counter = Counter()
        for (lang, word), n in words.items():
            counts[lang, 0, word] += n
            for length in range(1, LONGEST_NGRAM + 1):
                for piece in pieces(word, length):
                    counts[lang, length, piece] += n
        keys = list(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
            pa.array([k[2] for k in keys], pa.string()), pa.array(list(counts.values()), pa.int64()),
        ], names=["lang", "length", "piece", "n"])


class LanguageModel:
    """Log frequencies by language of words (length 0) and of n-grams by their length."""

    def __init__(self, languages: list[str], rows: dict[int, dict[str, int]], logs: np.ndarray):
        """rows: by length, the row of `logs` that holds a piece's log frequencies."""
        self.languages, self._rows, self._logs = languages, rows, logs
        self._unknown: dict[str, int] = {}
        self._unknown_logs: np.ndarray | None = None

    @staticmethod
    def from_counts(found: list[tuple[int, str, dict[str, int]]]) -> LanguageModel:
        """found: length, piece and count by language of every piece to know."""
        languages = sorted({lang for _, _, counts in found for lang in counts})
        logs = np.array([[counts.get(lang, 0) for lang in languages] for _, _, counts in found], float) + 0.1
        lengths = np.array([length for length, _, _ in found])
        rows: dict[int, dict[str, int]] = {length: {} for length in range(LONGEST_NGRAM + 1)}
        for i, (length, piece, _) in enumerate(found):
            rows[length][piece] = i
        for length in rows:
            logs[lengths == length] = np.log(logs[lengths == length] / logs[lengths == length].sum(0))
        return LanguageModel(languages, rows, logs)

    def _back_off(self, word: str) -> np.ndarray:
        for length in range(LONGEST_NGRAM, 0, -1):
            rows = self._rows[length]
            found = [rows[piece] for piece in pieces(word, length) if piece in rows]
            if found:
                return self._logs[found].sum(0) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; ties go to the first by name."""
        counts = Counter(_WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        words, unknown = self._rows[0], self._unknown
        known = {words[word]: n for word, n in counts.items() if word in words}
        logs = np.fromiter(known.values(), float, len(known)) @ self._logs[list(known)] if known else 0.0
        if others := [word for word in counts if word not in words]:
            if self._unknown_logs is None or len(unknown) + len(others) > len(self._unknown_logs):
                unknown.clear()
                self._unknown_logs = np.empty((max(REMEMBERED_WORDS, len(others)), len(self.languages)))
            for word in others:
                if word not in unknown:
                    self._unknown_logs[len(unknown)] = self._back_off(word)
                    unknown[word] = len(unknown)
            logs = logs + np.array([counts[word] for word in others], float) @ self._unknown_logs[[unknown[word] for word in others]]
        shares = np.exp(logs - logs.max())
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum())


def train_language_model(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents with a non-null `lang`, a bounded sample of each language chosen by doc_id and text.

    Without a labelled document the model knows no language and every text is undetermined.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.lit(1.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(documents_per_language / size)).otherwise(share)
    sample = labelled.where(F.pmod(row_key(), F.lit(1 << 20)) < share * (1 << 20))
    counts = sample.mapInArrow(_count, "lang string, length int, piece string, n long")
    pieces_found = (
        counts.groupBy("length", "piece", "lang").agg(F.sum("n").alias("n"))
        .groupBy("length", "piece").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"))
    )
    place = F.row_number().over(Window.partitionBy("length").orderBy(F.desc("total"), "piece"))
    most = F.when(F.col("length") == 0, VOCABULARY).otherwise(NGRAMS)
    rows = pieces_found.withColumn("place", place).where(F.col("place") <= most).select("length", "piece", "counts").collect()
    return LanguageModel.from_counts([tuple(row) for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: str | Column) -> DataFrame:
    """`keep` columns of every row with `lang_pred` and `score`; a text without a letter is undetermined."""
    ship_package(docs.sparkSession)
    kept = docs.select(*keep)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64()),
            ], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(predict, f"{columns}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id", held_out.alias("held_out"))
