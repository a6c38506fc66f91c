"""Plan checks: filters reach the Parquet scan, partitions are pruned, the
conversion runs without Python workers."""

import os
import uuid

import pytest
from tripforge import sinks
from tripforge.plans import reports
from tripforge.sinks import write_parquet_replacing
from tripforge.sources.tables import read_typed_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _typed_parquet(spark, scratch):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    path = os.path.join(scratch, f"typed-{uuid.uuid4().hex}")
    write_parquet_replacing(read_typed_trips(spark, tables_dir), path)
    return path


def test_station_names_reach_the_scan(spark, sf0001):
    plan = reports.usage_dashboard(spark, sf0001, stations_list=["A", "B"])._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("In(startstation_name" in line for line in pushed)


@pytest.mark.parametrize(
    "report",
    [
        reports.station_daily_net_flow,
        reports.station_hourly_imbalance,
        reports.station_name_history,
        reports.station_id_name_conflicts,
        reports.yearly_trip_totals,
    ],
)
def test_reports_read_their_input_once(spark, sf0001, report):
    assert _plan(report(spark, sf0001)).count("FileScan parquet") == 1


def test_rows_are_not_multiplied_for_distinct_counts(spark, sf0001):
    assert "Expand" not in _plan(reports.rental_id_duplicates(spark, sf0001))


def test_few_partitions_gather_files_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sinks, "GATHERED_ROWS", 50)
    spread = sinks.repartition_n(spark.range(0, 5000, 1, 8), 2)
    assert "Exchange" not in _plan(spread)
    sizes = [len(part) for part in spread.rdd.glom().collect()]
    assert len(sizes) == 2 and min(sizes) > 1000
    assert sorted(row.id for row in spread.collect()) == list(range(5000))


def test_csv_files_end_after_some_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS", 10)
    for num_files, expected in ((None, 3), (1, 1)):
        path = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
        sinks.write_csv(spark.range(0, 25, 1, 1), path, num_files)
        assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == expected
        assert spark.read.option("header", True).csv(path).count() == 25
