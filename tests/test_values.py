"""Exact results of exploration, catalog and backfill jobs on a few rows made up for the tests."""

import datetime as dt
import json
import os
import uuid

import pytest

from tripforge.functions.json import ordered_array_json, row_to_json
from tripforge.plans import reports, tables
from tripforge.schema import HEADER, SNAKE, TRIP_SCHEMA
from tripforge.sources.staged import read_footers

TIME = dt.datetime(2015, 3, 1, 8, 30)
TRIP = (1, 60.0, 7, TIME, 3, "Mill Row", TIME, 4, None)
LINE = '{},60,7,01/03/2015 08:30,3,"Mill Row, North",01/03/2015 08:20,4,Quay\n'


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_trip_as_json_leaves_out_nulls(spark):
    row = row_to_json(spark.createDataFrame([TRIP], TRIP_SCHEMA)).first()
    assert json.loads(row.json) == {
        "Rental Id": 1, "Duration": 60.0, "Bike Id": 7, "End Date": "2015-03-01T08:30:00", "EndStation Id": 3,
        "EndStation Name": "Mill Row", "Start Date": "2015-03-01T08:30:00", "StartStation Id": 4}


def test_array_follows_the_order_column(spark):
    rows = spark.createDataFrame([(10, "c"), (2, "b"), (1, "a")], "place int, name string")
    assert [x["name"] for x in json.loads(ordered_array_json(rows, "place").first().template)] == ["a", "b", "c"]


def test_columns_of_a_dataset_make_a_table(spark, folder):
    spark.createDataFrame([TRIP], TRIP_SCHEMA).write.parquet(f"{folder}/trips")
    described = tables.describe_parquet(spark, f"{folder}/trips")
    assert [tuple(r) for r in described.orderBy("order_id").collect()] == [(f.name, f.dataType.simpleString(), True, i) for i, f in enumerate(TRIP_SCHEMA)]
    name = f"made_{uuid.uuid4().hex}"
    made = tables.create_table_from_template(spark, name, tables.schema_from_description(described), f"{folder}/table")
    assert [r.column_name for r in made.orderBy("position").collect()] == HEADER
    assert spark.table(name).count() == 0


def test_staged_columns_match_by_exact_name(spark, folder):
    trips = spark.createDataFrame([TRIP], TRIP_SCHEMA).withColumnRenamed("Bike Id", "bike id")
    trips.coalesce(1).write.parquet(f"{folder}/trips")
    part, = [name for name in os.listdir(f"{folder}/trips") if name.endswith(".parquet")]
    files = spark.createDataFrame([("a", f"{folder}/trips/{part}")], "key string, path string")
    matched = {r.target_column: r.source_column for r in tables.column_matches(read_footers(spark, files)).collect()}
    assert matched == {name: None if name == "Bike Id" else name for name in HEADER}


def test_ad_hoc_query_shows_ten_trips_of_the_year(spark, folder):
    lines = [(str(i), "60", "7", f"01/03/{2015 + i % 2} 08:30", "3", "Mill Row", "01/03/2015 08:20", "4", "Quay", "k") for i in range(30)]
    spark.createDataFrame(lines, ", ".join(f"{name} string" for name in [*SNAKE, "extract_key"])).write.parquet(f"{folder}/trip_lines.parquet")
    shown = reports.ad_hoc_year_sql(spark, folder).collect()
    assert len(shown) == 10 and "2016" not in str(shown)
