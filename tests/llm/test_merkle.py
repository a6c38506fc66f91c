"""The manifest against a plain level-by-level tree; all documents are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripforge.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, proof string, received long"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes):
    """Every level of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _siblings(levels, place):
    out = ""
    for nodes in levels[:-1]:
        out += "".join(nodes[(place ^ 1):(place ^ 1) + 1])
        place >>= 1
    return out


def _plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row[:5])
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(((row[0] is not None, row[0], _leaf(row)) for row in trees[lang]), key=lambda x: (x[0], x[1] or 0, x[2])) for lang in order}
    levels = {lang: _levels([leaf for *_, leaf in tree]) for lang, tree in trees.items()}
    top = _levels([levels[lang][-1][0] for lang in order])
    out = []
    for place, lang in enumerate(order):
        for at, (_, doc_id, leaf) in enumerate(trees[lang]):
            out.append((doc_id, leaf, levels[lang][-1][0], top[-1][0], _hash(_siblings(levels[lang], at) + _siblings(top, place))))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("langs", [["en"], [None, "en", "é", "z"], [None, "", "de", "en", "fr"]])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels, langs):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i * 7 % 101, f"s{i % 3}", langs[min(i % 11, len(langs) - 1)], len("text") if i % 5 else None, f"text é {i}" if i % 4 else None, "x", "y", 0) for i in range(45)]
    rows += [rows[3], (None, None, None, None, None, None, None, None), (3, "s", "en", 0, "", "x", "y", 1)]
    got = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((tuple(row)[:5] for row in got), key=str) == _plain(rows)
    assert all(row.verified and row.folded_root == row.root for row in got)


def test_one_document_is_its_own_root(spark):
    rows = [(1, "s", "en", 4, "text", "x", "y", 4)]
    row, = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(rows[0][:5])
    assert row.proof_sha256 == _hash("")


def test_changed_fields_do_not_verify(spark):
    rows = [(i, "s", "en" if i % 3 else None, i, "a" * i, "x", "y", None if i == 7 else i + (i % 4 == 0)) for i in range(30)]
    got = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA), {"n_chars": "received"}).collect()
    assert {row.doc_id for row in got if not row.verified} == {7, *range(0, 30, 4)}
    assert len({row.root for row in got}) == 1


def test_no_documents(spark):
    assert merkle.verify_documents(spark.createDataFrame([], SCHEMA)).agg(F.count("*")).first()[0] == 0
