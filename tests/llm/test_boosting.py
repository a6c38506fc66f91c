"""Trees trained by Spark on counted examples, and which documents give examples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripforge.llm import personal_data
from tripforge.llm.boosting import BoostedTrees
from tripforge.llm.text import row_key


def _table(spark, rows, parts):
    made = [(bytearray(np.array(values, np.int32).tobytes()), positive, n) for values, positive, n in rows]
    return spark.createDataFrame(made, "features binary, positive long, n long").repartition(parts)


def test_trees_do_not_depend_on_how_examples_are_counted_and_dealt(spark):
    counted = [((i % 7, i % 5, 3), 4 * (i % 7 > 3 and i % 5 < 2), 4) for i in range(35)]
    single = [(values, positive // 4, 1) for values, positive, _ in counted for _ in range(4)]
    matrix = np.array([values for values, _, _ in counted])
    scores = [BoostedTrees(_table(spark, rows, parts)).scores(matrix) for rows, parts in ((counted, 1), (single, 3))]
    assert np.allclose(*scores)
    assert ((scores[0] > 0.5) == [positive > 0 for _, positive, _ in counted]).all()


def test_all_documents_give_examples(spark, monkeypatch):
    """The numbers are made up."""
    docs = spark.range(60_000).selectExpr("id doc_id", "concat('write +1 555 010-', 1000 + id % 9000, ' for order ', 10000000 + id) text")

    class Stop(Exception):
        pass

    def watch(examples):
        raise Stop(examples.agg(F.sum("positive")).first()[0])

    monkeypatch.setattr(personal_data, "BoostedTrees", watch)
    with pytest.raises(Stop) as found:
        personal_data.train_detector(docs)
    # Each number counts as written and in two other forms.
    assert found.value.args[0] == 3 * docs.where(row_key() % 4 != 0).count()
