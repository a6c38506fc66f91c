"""Delivered extracts, merged rentals and station capacity, on small rows made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripforge.operators import forecast, manifest
from tripforge.schema import HEADER, TRIP_SCHEMA

HEAD = ",".join(HEADER)
D = dt.date


def _line(rental, name="Mill Row"):
    return f'{rental},60,7,01/02/2022 10:05,3,"{name}",01/02/2022 10:04,4,Quay'


# Damaged on purpose: other column orders and quoting, cut lines, missing and repeated columns, no content.
FILES = {
    "d/1/a.csv": f"{HEAD}\n{_line(1)}\n{_line(2, 'Two' + chr(10) + 'lines, \"\"quoted\"\"')}\n\n{_line(3)},extra\n4,60\n".encode(),
    "d/1/b.csv": ("﻿" + ",".join(f'" {name.upper()} "' for name in reversed(HEADER)) + ',"More"\r\n"Quay","4","01/02/2022 10:04","","3","01/02/2022 10:05","7","60","5","x"\r\n').encode(),
    "d/2/c.csv": HEAD.replace("Bike Id", "Bike").encode() + b"\n" + _line(6).encode(),
    "d/2/e.csv": f"{HEAD}\n{_line(60)}\n".encode(),
    "d/3/a.csv": f"{HEAD}\n{_line(8)}\n{_line(8)}\n".encode(),
    "d/4/none.csv": b"",
    "d/5/null.csv": None,
    "d/6/long.csv": f"{HEAD}\n{_line(9, 'n' * 200_000)}\n".encode(),
    "d/6/twice.csv.old": f"{HEAD},End Date\n".encode(),
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(list(FILES.items()), "key string, content binary")


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def _trip(rental=1, start=None, end=None, start_id=None, start_name=None, end_id=None, end_name=None, duration=1.0):
    return (rental, duration, 1, end, end_id, end_name, start, start_id, start_name)


def test_calendar_gaps(spark):
    keys = ["x/01Data03Ja16-05January2016.csv", "02Data10JAN2016-11Jan16.xlsx", "old/10Jan2016-10Jan2016.csv", "20Ju16-21Jul2016.csv", "30Feb2016-02Mar2016.csv",
            "20Mar2016-19Mar2016.csv", "13Jan2016-13Jan2016.CSV", "notes.csv", "06Jan2016.csv", "14Jan2016-14Jan2016.csv"]
    listing = spark.createDataFrame([(key,) for key in keys], "key string")
    assert sorted(map(tuple, manifest.extract_calendar_gaps(listing).collect())) == [
        (D(2016, 1, 6), D(2016, 1, 9), 4), (D(2016, 1, 12), D(2016, 1, 13), 2)]
    assert manifest.extract_calendar_gaps(listing.limit(0)).count() == 0


def test_backtest_matches_a_plain_version(spark):
    first, hires, made = D(2022, 1, 3), {}, []
    covered = [first + dt.timedelta(i) for i in range(31) if i not in (8, 9)]
    for i in range(33):
        for station in (1, 2):
            for n in range((i * 7 + station * 5) % 4 + (station == 2 and i > 25)):
                day = first + dt.timedelta(i)
                made += [_trip(len(made), dt.datetime(day.year, day.month, day.day, n), start_id=station)] * (1 + n % 2)
                hires[station, day] = hires.get((station, day), 0) + 1
    expected = {}
    for weeks in (1, 3):
        errors, total = [], 0
        for day in covered[-14:]:
            earlier = [d for d in covered if d < day and d.weekday() == day.weekday()][-weeks:]
            for station in (1, 2) if earlier else ():
                total += hires.get((station, day), 0)
                errors.append(sum(hires.get((station, d), 0) for d in earlier) / len(earlier) - hires.get((station, day), 0))
        expected[weeks] = (total, sum(map(abs, errors)), sum(e * e for e in errors), sum(map(abs, errors)) / total)
    days = spark.createDataFrame([(day,) for day in covered], "day date")
    trips = spark.createDataFrame(made, TRIP_SCHEMA)
    got = {r.window_weeks: tuple(r)[1:] for r in forecast.forecast_backtest(trips, days, (1, 3)).collect()}
    assert got == {weeks: pytest.approx(values) for weeks, values in expected.items()}
    assert [tuple(r) for r in forecast.forecast_backtest(trips, days.where(F.lit(False)), (2,)).collect()] == [(2, 0, 0.0, 0.0, None)]
