"""Typing rules: day-first times, 32-bit ids, durations, and the CSV conversion."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripforge.functions.parsing import parse_day_first, parse_fixed, to_double, to_int32
from tripforge.schema import HEADER, TRIP_SCHEMA, SchemaMismatch, assert_schema

T = dt.datetime

DATE_CASES = [
    # text, multi-format, minute prefix, fixed format
    ("03/02/2016 07:05", T(2016, 2, 3, 7, 5), T(2016, 2, 3, 7, 5), T(2016, 2, 3, 7, 5)),
    ("3/2/2016 7:05", T(2016, 2, 3, 7, 5), T(2016, 2, 3, 7, 5), None),
    ("03/02/2016 07:05:59", T(2016, 2, 3, 7, 5, 59), T(2016, 2, 3, 7, 5), None),
    ("03/02/2016 07:05 x", None, T(2016, 2, 3, 7, 5), None),
    ("03/02/16 07:05", None, None, None),
    ("31/02/2016 07:05", None, None, None),
    ("2022-09-12 07:05", None, None, None),
    (" 08/12/2019 19:57 ", T(2019, 12, 8, 19, 57), T(2019, 12, 8, 19, 57), None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_date_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "s string")
    rows = df.select(
        "s",
        parse_day_first(F.col("s")).alias("multi"),
        parse_day_first(F.col("s"), minute_prefix=True).alias("prefix"),
        parse_fixed(F.col("s")).alias("fixed"),
    ).collect()
    got = {r["s"]: (r["multi"], r["prefix"], r["fixed"]) for r in rows}
    for text, multi, prefix, fixed in DATE_CASES:
        assert got[text] == (multi, prefix, fixed), text


NUMBER_CASES = [
    ("12", 12, 12.0),
    (" 12 ", 12, 12.0),
    ("12.0", 12, 12.0),
    ("12.9", 12, 12.9),
    ("-12.9", -12, -12.9),
    ("1e3", 1000, 1000.0),
    ("abc", None, None),
    ("", None, None),
    ("3000000000", None, 3e9),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("12d", None, None),
    ("-", None, None),
    (None, None, None),
]


def test_number_casts(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "s string")
    rows = df.select("s", to_int32(F.col("s")).alias("i"), to_double(F.col("s")).alias("d")).collect()
    got = {r["s"]: (r["i"], r["d"]) for r in rows}
    for text, i, d in NUMBER_CASES:
        assert got[text] == (i, d), text


# Trip lines invented for the tests, with a repeated line, bad ids and dates.
FIXTURE_CSV = (
    "Rental Id,Duration,Bike Id,End Date,EndStation Id,EndStation Name,Start Date,StartStation Id,StartStation Name\n"
    '1,600,11,03/02/2015 07:15,2,"Mill Lane, East",03/02/2015 07:05,1,"Oak Square, West"\n'
    '2,330,12,3/2/2015 8:05:30,1.0,"Oak Square, West",3/2/2015 8:00:00,2,"Mill Lane, East"\n'
    '3,1200,11,01/01/2016 00:10,2,"Mill Lane, East",31/12/2015 23:50,2,"Mill Lane, East"\n'
    '4,,13,,,,04/02/2015 09:00,1,"Oak Square, West"\n'
    "5,n/a,x,31/02/2015 10:00,3,Queen's Dock,04/02/2015 09:30,3,Queen's Dock\n"
    '1,600,11,03/02/2015 07:15,2,"Mill Lane, East",03/02/2015 07:05,1,"Oak Square, West"\n'
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_schema_check_names_the_difference(spark):
    df = spark.createDataFrame([], TRIP_SCHEMA)
    assert_schema(df)
    with pytest.raises(SchemaMismatch, match="Bike Id"):
        assert_schema(df.drop("Bike Id"))
    swapped = df.select(*[F.col(f"`{h}`") for h in [HEADER[1], HEADER[0]] + HEADER[2:]])
    with pytest.raises(SchemaMismatch, match="position 0"):
        assert_schema(swapped)
    with pytest.raises(SchemaMismatch, match="extra"):
        assert_schema(df.withColumn("x", F.lit(1)))
