"""Shared lines against a plain count, with rare, common and odd lines; all text is made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripforge.llm import repeated_lines

SCHEMA = "doc_id long, text string, row_key string, keep string, place string"


def _plain(rows, fewest, shortest):
    """Each row's lines, how many go, and what stays."""
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < shortest or len(holders[key(line)]) < fewest]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    lines = [f"line {n}" for n in range(400)] + ["All Rights reserved ", "\tall rights RESERVED", "", " ", "é", "É", "日本語", "a\rb"]
    texts = ["\n".join([*rng.choices(lines, k=rng.randrange(12)), "on nearly every page"][rng.random() < 0.1:]) for _ in range(600)]
    out = [(i, text, "x", "y", "z") for i, text in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, "\n"), (903, "same line\n" * 30_000), (None, "on nearly every page\nalone"), (0, "another text with a used id\nline 3"), (None, None)]
    return out + [(*pair, "x", "y", "z") for pair in odd] + out[5:7] * 9


@pytest.mark.parametrize("fewest, shortest", [(10, 1), (2, 1), (5, 7), (1, 1)])
def test_lines_match_a_plain_count(spark, rows, fewest, shortest):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = repeated_lines.drop_shared_lines(docs, fewest, shortest)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, fewest, shortest)


def test_a_line_over_many_ranges_and_batches(spark):
    """One line fills all ranges; each holds fewer documents than needed, and some batches only that line."""
    rows = [(i, f"everywhere\nonly {i}" if i % 50 else "everywhere\neverywhere", "x", "y", "z") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
        for fewest in (10, 300, 301):
            got = repeated_lines.drop_shared_lines(docs, fewest)
            assert sorted(map(tuple, got.collect()), key=str) == _plain(rows, fewest, 1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_bitmaps_cover_only_documents_that_lose_lines(spark):
    rows = [(i, f"own {i}\nshared\nlast {i}", "x", "y", "z") for i in range(12)] + [(99, "own words", "x", "y", "z")]
    maps = repeated_lines.keep_maps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(row.doc_id for row in maps) == list(range(12))
    assert {tuple(repeated_lines.kept_places(bytes(row.keep), 3)) for row in maps} == {(True, False, True)}
    assert repeated_lines.kept_places(None, 2).all()


def test_no_documents(spark):
    assert repeated_lines.drop_shared_lines(spark.createDataFrame([], SCHEMA)).agg(F.count("*")).first()[0] == 0
