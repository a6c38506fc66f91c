"""Staged files that differ: which load whole, the columns they give together, and the switch of the serving table."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripforge.plans import tables
from tripforge.schema import TRIP_SCHEMA
from tripforge.sources import staged

NOON = dt.datetime(2020, 1, 1, 12)


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, f"staged-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _staged(spark, folder, contents):
    for name, table in contents.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return spark.createDataFrame([(name, os.path.join(folder, f"{name}.parquet")) for name in contents], "key string, path string")


def test_a_file_loads_exactly_when_every_value_casts(spark, folder):
    contents = {
        "text times": pa.table({"End Date": ["2020-01-01 12:00:00", None]}),
        "pandas times": pa.table({"End Date": pa.array([NOON], pa.timestamp("ns"))}),
        "no such time": pa.table({"End Date": ["2020-13-01 12:00:00"]}),
        "fractional ids": pa.table({"Rental Id": [12.5]}),
        "id too large": pa.table({"Rental Id": [3_000_000_000]}),
        "id not a number": pa.table({"Rental Id": [float("nan")]}),
        "padded [1] + é": pa.table({"Rental Id": [" 7 "]}),
        "one bad value": pa.table({"Duration": ["60"] * 5000 + ["n/a"]}),
        "times as flags": pa.table({"Start Date": pa.array([b"x"], pa.binary())}),
        "other columns": pa.table({"note": ["n/a"], "codes": [[("a", 1)]]}, schema=pa.schema([("note", pa.string()), ("codes", pa.map_(pa.string(), pa.int32()))])),
        "categories": pa.table({"EndStation Name": pa.array(["A", "A"]).dictionary_encode()}),
        "no rows": pa.table({"Duration": pa.array([], pa.string())}),
    }
    files = _staged(spark, folder, contents)
    status, table = tables.load_serving_table(spark, files, f"{folder}/status", f"{folder}/table", f"t{uuid.uuid4().hex}")
    found = {row.key: row for row in status.collect()}
    assert {key for key, row in found.items() if row.status == "skipped"} == {"no such time", "id too large", "id not a number", "one bad value", "times as flags"}
    assert all((row.error is None) == (row.status == "loaded") for row in found.values())
    assert found["one bad value"].rows == 0 and "Duration" in found["one bad value"].error
    loaded = table.collect()
    assert len(loaded) == sum(row.rows for row in found.values()) == 8
    assert sorted(row["End Date"] for row in loaded if row["End Date"]) == [NOON, NOON]
    assert sorted(row["Rental Id"] for row in loaded if row["Rental Id"]) == [7, 12]


def test_differing_files_give_one_column_list(spark, folder):
    contents = {
        "a": pa.table({"id": pa.array([1, 2], pa.int32()), "when": ["2020-01-01 12:00:00", None], "n": pa.array([1, None], pa.int32())}),
        "b": pa.table({"new": ["x"], "n": pa.array([2], pa.int64()), "id": pa.array([3], pa.int64()), "when": pa.array([NOON], pa.timestamp("us", tz="UTC"))}),
        "c": pa.table({"ID": ["y"], "n": [0.5], "mixed": [True]}),
        "d": pa.table({"mixed": pa.array([4], pa.int32()), "n": ["many"]}),
    }
    files = _staged(spark, folder, contents)
    name = f"t{uuid.uuid4().hex}"
    for _ in range(2):
        status, _table = tables.load_serving_table(spark, files, f"{folder}/status", f"{folder}/table", name, target=None)
        assert {row.key for row in status.collect() if row.status == "skipped"} == {"d"}
        assert [tuple(row) for row in tables.filled_columns(spark, name).orderBy("order_id").collect()] == [
            ("id", "bigint", 0, 3), ("when", "timestamp", 1, 2), ("n", "double", 2, 3), ("new", "string", 3, 1), ("ID", "string", 4, 1), ("mixed", "string", 5, 1)]
    # A later load without some files has other columns and still takes the table's place.
    tables.load_serving_table(spark, files.where("key = 'a'"), f"{folder}/status", f"{folder}/table", name, target=None)
    assert [row.column_name for row in tables.filled_columns(spark, name).orderBy("order_id").collect()] == ["id", "when", "n"]


def test_readers_keep_the_old_table_until_the_new_one_is_filled(spark, folder, monkeypatch):
    files = _staged(spark, folder, {"a": pa.table({"Duration": [1.0]}), "b": pa.table({"Duration": [2.0]})})
    name = f"t{uuid.uuid4().hex}"
    load = lambda chosen: tables.load_serving_table(spark, chosen, f"{folder}/status", f"{folder}/table", name)[1]
    durations = lambda: sorted(row.Duration for row in spark.table(name).collect())
    load(files.where("key = 'a'"))
    serve = tables.serve_table

    def watched(*args):
        assert durations() == [1.0]
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "serve_table", watched)
    with pytest.raises(KeyboardInterrupt):
        load(files)
    assert durations() == [1.0]
    monkeypatch.setattr(tables, "serve_table", serve)
    dropped = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **named: dropped.append(text) or run(self, text, *args, **named))
    load(files)
    assert durations() == [1.0, 2.0] and spark.table(name).schema == TRIP_SCHEMA
    assert not [text for text in dropped if text.startswith(("DROP", "ALTER")) and f"`{name}` RENAME" in text or text == f"DROP TABLE `{name}`"]


def test_footers_are_read_without_the_rows(spark, folder):
    files = _staged(spark, folder, {"a": pa.table({"Duration": [1.0] * 300_000, "Bike Id": pa.array(range(300_000), pa.int32())})})
    path = f"{folder}/a.parquet"
    with open(path, "r+b") as file:
        file.write(b"\0" * (os.path.getsize(path) - 4096))
    footer = staged.read_footers(spark, files).first()
    assert footer.rows == 300_000 and footer.error is None
    assert staged.validate_files(spark, files, f"{folder}/status").first().status == "skipped"


def test_no_staged_files(spark, folder):
    none = spark.createDataFrame([], "key string, path string")
    status, table = tables.load_serving_table(spark, none, f"{folder}/status", f"{folder}/table", f"t{uuid.uuid4().hex}")
    assert status.count() == table.count() == 0 and table.schema == TRIP_SCHEMA
