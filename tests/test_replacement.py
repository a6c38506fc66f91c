"""Replacing a dataset: rows written once, and a whole version wherever a job is killed."""

import os
import uuid

import pytest

from tripforge import sinks


def _values(df):
    return sorted(row.id for row in df.collect())


def test_versions_change_places(spark, scratch):
    path = os.path.join(scratch, f"replaced-{uuid.uuid4().hex}", "data")
    for n in (2, 5, 3):
        sinks.write_parquet_replacing(spark.range(n), path, 1, expected=None)
        assert _values(spark.read.parquet(path)) == list(range(n))
        assert len([name for name in os.listdir(path) if name.endswith(".parquet")]) == 1
    assert _values(spark.read.parquet(os.path.join(os.path.dirname(path), "_data.spare"))) == list(range(5))
    # The rows may come from the version that they replace.
    sinks.write_parquet_replacing(spark.read.parquet(path).where("id > 0"), path, expected=None)
    assert _values(spark.read.parquet(path)) == [1, 2]


@pytest.mark.parametrize("step", [1, 2, 3])
def test_a_killed_switch_leaves_a_whole_version(spark, scratch, monkeypatch, step):
    path = os.path.join(scratch, f"killed-{uuid.uuid4().hex}", "data")
    sinks.write_parquet_replacing(spark.range(2), path, expected=None)
    rename, calls = sinks._rename, []

    def killed(*args):
        calls.append(args)
        if len(calls) == step:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(sinks, "_rename", killed)
    with pytest.raises(KeyboardInterrupt):
        sinks.write_parquet_replacing(spark.range(4), path, expected=None)
    monkeypatch.setattr(sinks, "_rename", rename)
    # Before the first renaming the old version stands; after it, the new one wins.
    assert _values(sinks.read_replaced(spark, path)) == list(range(2 if step == 1 else 4))
    sinks.write_parquet_replacing(spark.range(6), path, expected=None)
    assert _values(sinks.read_replaced(spark, path)) == list(range(6))


def test_failing_rows_leave_the_old_version(spark, scratch):
    path = os.path.join(scratch, f"failing-{uuid.uuid4().hex}", "data")
    sinks.write_parquet_replacing(spark.range(2), path, expected=None)
    with pytest.raises(Exception, match="bad row"):
        sinks.write_parquet_replacing(spark.range(9).selectExpr("if(id = 7, raise_error('bad row'), id) as id"), path, expected=None)
    assert _values(spark.read.parquet(path)) == [0, 1]
