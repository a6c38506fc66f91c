"""Stages of the corpus pipeline keep the columns they are given, whatever their names."""

import corpus_pipeline


def test_columns_with_names_of_the_stages_stay(spark):
    passage = " ".join(f"word{n}" for n in range(60))
    texts = ["before " + passage, passage + " and a different end", "something else entirely", "something else entirely"]
    names = ["n_removed", "_key", "_row_key", "row_key", "key", "row", "_rejected"]
    rows = [(i, text, len(text), *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "n_chars long", *[f"`{name}` string" for name in names]]))
    cut = {row.doc_id: row for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: row.text for i, row in cut.items()} == {0: texts[0], 1: "and a different end", 2: texts[2], 3: texts[3]}
    assert all(tuple(row)[3:] == rows[i][3:] and row.n_chars == len(row.text) for i, row in cut.items())
    # The second document is a near copy of the first, the last an exact one.
    kept = {row.doc_id: tuple(row) for row in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()}
    assert kept == {i: rows[i] for i in (0, 2)}
