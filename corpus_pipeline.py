"""From raw documents to packed training sequences, a table written after each stage.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns they came with; the last returns the places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.near_duplicates import near_duplicates
from tripforge.llm.packing import pack_documents
from tripforge.llm.personal_data import redact_documents, train_detector
from tripforge.llm.quality import judge_quality
from tripforge.llm.storage import written
from tripforge.llm.substrings import without_repeats
from tripforge.llm.text import documents, row_key, tokenizer_file

#: Similarity in percent from which the later of two documents counts as a copy.
NEAR_COPY = 80


def _without_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of `docs` whose verdict is not a rejection; verdicts belong to rows by their key."""
    rejected = verdicts.where("not kept").select("row_key").distinct().alias("rejected")
    return docs.join(rejected, row_key() == F.col("rejected.row_key"), "left_anti")


def _measured(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars`, where it has that column, counted anew after the text has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without_rejected(docs, judge_quality(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once."""
    kept = _without_rejected(docs, near_duplicates(docs, NEAR_COPY))
    return kept.select(F.struct("*").alias("row"), row_key().alias("key")).dropDuplicates(["key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without words goes."""
    return _measured(without_repeats(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_documents(docs, train_detector(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; each works on what the one before has written."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
