"""Report jobs: each takes a session and the folder of input tables, returns a DataFrame.

The trip reports type the `trip_lines` table on the fly with the conversion
job's rules, so they answer the same questions as a query over the typed
Parquet output. Every function is lazy: nothing runs until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge import session
from tripforge.functions.json import row_to_json
from tripforge.functions.parsing import parse_day_first, parse_fixed
from tripforge.functions.strings import DEFAULT_BASE_URL, base_name, build_url, last_suffix, normalize_name
from tripforge.operators import (
    bikes,
    concurrency,
    filters,
    forecast,
    manifest,
    profile,
    quality,
    stations,
    usage,
)
from tripforge.operators.typing import cast_columns
from tripforge.schema import (
    BIKE_ID,
    DURATION,
    END_DATE,
    END_STATION_ID,
    END_STATION_NAME,
    HEADER,
    START_DATE,
    START_STATION_ID,
    START_STATION_NAME,
    to_snake,
)
from tripforge.sinks import repartition_n as repartition_rows
from tripforge.sources.delivered import header_drift
from tripforge.sources.tables import read_raw_lines, read_table, read_typed_trips
from tripforge.sources.workbook import scan_workbooks


def _trips(
    spark: SparkSession, tables_dir: str, keep_key: bool = False, columns: list[str] | None = None, start_stations=None
) -> DataFrame:
    return read_typed_trips(spark, tables_dir, keep_key=keep_key, columns=columns, start_stations=start_stations)


def _objects(spark: SparkSession, tables_dir: str, name: str = "source_objects") -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, name).select("key", "size", "modified")


# Trip selections -----------------------------------------------------------


def typed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips, typed, in report column names."""
    return to_snake(_trips(spark, tables_dir))


def filter_year(spark: SparkSession, tables_dir: str, year: int = 2015) -> DataFrame:
    """Trips that were returned in one calendar year (2015 by default)."""
    return to_snake(filters.filter_year(_trips(spark, tables_dir, columns=HEADER), year))


def filter_date_range(
    spark: SparkSession, tables_dir: str, start=filters.DEFAULT_FROM, end=filters.DEFAULT_TO
) -> DataFrame:
    """Trips hired in a half-open range of times (2016 to 2020 by default)."""
    return to_snake(filters.filter_date_range(_trips(spark, tables_dir, columns=HEADER), start, end))


def filter_station(spark: SparkSession, tables_dir: str, names=filters.DEFAULT_STATIONS) -> DataFrame:
    """Trips from a list of start station names, matched exactly."""
    return to_snake(filters.filter_station(_trips(spark, tables_dir, columns=HEADER, start_stations=names), names))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n trips by Rental Id and then every other column, NULLs last."""
    return to_snake(profile.preview_rows(_trips(spark, tables_dir), n))


def repartition_n(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The typed trips spread round robin over exactly n partitions (n files when written)."""
    return to_snake(repartition_rows(_trips(spark, tables_dir), n))


def ad_hoc_year_sql(spark: SparkSession, tables_dir: str, year: int = 2015, limit: int = 10) -> DataFrame:
    """Register the typed trips as `usage_stats` and query one year of returns in SQL."""
    _trips(spark, tables_dir).createOrReplaceTempView("usage_stats")
    query = """
        SELECT *
        FROM usage_stats
        WHERE `End Date` >= make_timestamp(:year, 1, 1, 0, 0, 0)
          AND `End Date` < make_timestamp(:year + 1, 1, 1, 0, 0, 0)
        LIMIT :limit
    """
    return to_snake(spark.sql(query, args={"year": year, "limit": limit}))


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start station id, answered in SQL over the session view `usage_stats`."""
    _trips(spark, tables_dir).createOrReplaceTempView("usage_stats")
    return spark.sql(
        "SELECT `StartStation Id` AS station_id, count(*) AS trips FROM usage_stats GROUP BY `StartStation Id`"
    )


# Column-level views ----------------------------------------------------------


def cast_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip lines with ids cast to int and Duration to double; dates and names stay text."""
    session.prepare(spark)
    raw = read_raw_lines(spark, tables_dir, as_csv_cells=False).drop("extract_key")
    return to_snake(cast_columns(raw))


def parse_timestamp_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire and return text next to their day-first parse (minutes or seconds)."""
    session.prepare(spark)
    lines = read_table(spark, tables_dir, "trip_lines")
    return lines.select(
        "start_date",
        parse_day_first(F.col("start_date")).alias("start_parsed"),
        "end_date",
        parse_day_first(F.col("end_date")).alias("end_parsed"),
    )


def parse_timestamp_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire text next to its parse with the one zero-padded minute format."""
    session.prepare(spark)
    lines = read_table(spark, tables_dir, "trip_lines")
    return lines.select("start_date", parse_fixed(F.col("start_date")).alias("start_parsed"))


def extract_date_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's return time and its calendar year."""
    return profile.extract_date_part(_trips(spark, tables_dir))


def row_to_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip as a JSON object keyed by column name, NULL fields left out."""
    return row_to_json(_trips(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the typed trips."""
    return profile.table_shape(_trips(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every typed trip column."""
    return profile.column_profile(_trips(spark, tables_dir))


# Usage reports -----------------------------------------------------------------


def date_bucket_usage(spark: SparkSession, tables_dir: str, unit: str = "week") -> DataFrame:
    """Trips and riding time per bucket of hire time (weeks by default)."""
    return usage.date_bucket_usage(_trips(spark, tables_dir, columns=[START_DATE, DURATION]), unit)


def usage_dashboard(
    spark: SparkSession,
    tables_dir: str,
    start=filters.DEFAULT_FROM,
    end=filters.DEFAULT_TO,
    unit: str = "month",
    stations_list=(filters.DEFAULT_STATION,),
) -> DataFrame:
    """The dashboard table: date range, start stations, then date buckets."""
    return usage.usage_dashboard(
        _trips(spark, tables_dir, columns=[START_DATE, DURATION, START_STATION_NAME], start_stations=stations_list),
        start,
        end,
        unit,
        stations_list,
    )


def usage_by_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, riding time, mean riding time and distinct bikes per start station."""
    return usage.usage_by_start_station(
        _trips(spark, tables_dir, columns=[START_STATION_ID, DURATION, BIKE_ID])
    )


def top_start_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest start stations, ranked."""
    return usage.top_start_stations(_trips(spark, tables_dir, columns=[START_STATION_ID]), k)


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of trips and riding time."""
    return usage.station_pair_flows(
        _trips(spark, tables_dir, columns=[START_STATION_ID, END_STATION_ID, DURATION])
    )


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net change of bikes per station and day."""
    return usage.station_daily_net_flow(
        _trips(spark, tables_dir, columns=[START_STATION_ID, START_DATE, END_STATION_ID, END_DATE])
    )


def usage_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean riding time per hour of the day of hire."""
    return usage.usage_by_hour_of_day(_trips(spark, tables_dir, columns=[START_DATE, DURATION]))


def usage_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and riding time per ISO weekday of hire."""
    return usage.usage_by_weekday(_trips(spark, tables_dir, columns=[START_DATE, DURATION]))


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of trips returned to their start station."""
    return usage.round_trip_share(
        _trips(spark, tables_dir, columns=[START_DATE, START_STATION_ID, END_STATION_ID])
    )


def yearly_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and riding time per year, with the change from the year before."""
    return usage.yearly_trip_totals(_trips(spark, tables_dir, columns=[START_DATE, DURATION]))


def rolling_7day_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day of hire and over the seven calendar days ending that day."""
    return usage.rolling_7day_usage(_trips(spark, tables_dir, columns=[START_DATE]))


def station_hourly_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station and hour of the day."""
    return usage.station_hourly_imbalance(
        _trips(spark, tables_dir, columns=[START_STATION_ID, START_DATE, END_STATION_ID, END_DATE])
    )


def commute_peak_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the share of hires made in weekday commuting peaks."""
    return usage.commute_peak_share(_trips(spark, tables_dir, columns=[START_DATE]))


def busiest_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of the day with most hires at each start station."""
    return usage.busiest_hour_per_station(_trips(spark, tables_dir, columns=[START_STATION_ID, START_DATE]))


def dashboard_station_picklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start station names offered by the dashboard filter, with trip counts."""
    return usage.dashboard_station_picklist(_trips(spark, tables_dir, columns=[START_STATION_NAME]))


def bike_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires, riding time, first and last hire and distinct start stations per bike."""
    return usage.bike_usage_summary(
        _trips(spark, tables_dir, columns=[BIKE_ID, DURATION, START_DATE, START_STATION_ID])
    )


def monthly_active_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct bikes hired per month."""
    return usage.monthly_active_bikes(_trips(spark, tables_dir, columns=[START_DATE, BIKE_ID]))


def approx_active_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct bikes per month (HyperLogLog++, within 5%)."""
    return usage.approx_active_bikes(_trips(spark, tables_dir, columns=[START_DATE, BIKE_ID]))


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ride length per month."""
    return usage.duration_quantiles(_trips(spark, tables_dir, columns=[START_DATE, DURATION]))


def bike_relocation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of a bike between two hires without a trip: end and next start differ."""
    return bikes.bike_relocation_gaps(_trips(spark, tables_dir, columns=HEADER))


def concurrent_rentals_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the largest number of bikes out on hire at the same instant."""
    return concurrency.concurrent_rentals_peak(_trips(spark, tables_dir, columns=HEADER))


def _covered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days of the weeks that the extracts' names give."""
    week = quality.extract_week(F.col("extract_key"))
    weeks = read_table(spark, tables_dir, "trip_lines").select("extract_key").distinct().select(*[d.alias(n) for d, n in zip(week, ("a", "b"))])
    return weeks.where("a <= b").select(F.explode(F.sequence("a", "b")).alias("day"))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hires per start station for the week after the data ends."""
    trips = _trips(spark, tables_dir, columns=[START_STATION_ID, START_DATE])
    return forecast.station_demand_forecast(trips, covered=_covered_days(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the station forecast on the last two covered weeks, per window length."""
    return forecast.forecast_backtest(_trips(spark, tables_dir, columns=HEADER), _covered_days(spark, tables_dir))


def station_capacity_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations empty or fill first at each hour, measured against their docks."""
    return stations.station_capacity_pressure(station_hourly_imbalance(spark, tables_dir), read_table(spark, tables_dir, "station_reference"))


def station_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted, unused, dockless and differently named stations of the station reference."""
    trips = _trips(spark, tables_dir, columns=[START_STATION_ID, START_STATION_NAME, END_STATION_ID, END_STATION_NAME])
    return stations.station_reference_check(trips, read_table(spark, tables_dir, "station_reference"))


def station_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact name of every station id, with first and last sighting."""
    return stations.station_name_history(
        _trips(
            spark,
            tables_dir,
            columns=[START_STATION_ID, START_STATION_NAME, START_DATE, END_STATION_ID, END_STATION_NAME, END_DATE],
        )
    )


def station_id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned station names that stand for two or more station ids."""
    return stations.station_id_name_conflicts(
        _trips(spark, tables_dir, columns=[START_STATION_ID, START_STATION_NAME, END_STATION_ID, END_STATION_NAME])
    )


# Quality reports -----------------------------------------------------------------


def extract_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, untypable values by kind, blank returns, repeats."""
    session.prepare(spark)
    return quality.extract_quality_report(read_raw_lines(spark, tables_dir, as_csv_cells=False))


def rental_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental ids seen more than once, with distinct rows and files holding them."""
    return quality.rental_id_duplicates(_trips(spark, tables_dir, keep_key=True, columns=HEADER))


def duplicate_extract_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of extract files holding exactly the same lines."""
    session.prepare(spark)
    return quality.duplicate_extract_copies(read_raw_lines(spark, tables_dir, as_csv_cells=False))


def duration_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, trips whose Duration disagrees with the time gap."""
    return quality.duration_consistency_check(
        _trips(spark, tables_dir, keep_key=True, columns=[DURATION, START_DATE, END_DATE])
    )


def trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per kind of impossible or suspicious time or duration."""
    return quality.trip_anomalies(_trips(spark, tables_dir, columns=[END_DATE, START_DATE, DURATION]))


def late_lines_by_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, lines hired before or after the week its name covers."""
    return quality.late_lines_by_extract(_trips(spark, tables_dir, keep_key=True, columns=[START_DATE]))


def extract_week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, line count, earliest and latest hire, missing hire times."""
    return quality.extract_week_coverage(_trips(spark, tables_dir, keep_key=True, columns=[START_DATE]))


# Manifest reports ---------------------------------------------------------------


def filter_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects whose last suffix is exactly .csv or .xlsx."""
    return manifest.filter_suffix(_objects(spark, tables_dir))


def filter_globs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects passing the include and exclude rules of the landing copy."""
    return manifest.filter_globs(_objects(spark, tables_dir))


def normalize_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys next to their download names (prefix and spaces removed)."""
    return _objects(spark, tables_dir).select("key", normalize_name(F.col("key")).alias("name"))


def path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys split into base name and last suffix."""
    return _objects(spark, tables_dir).select(
        "key", base_name(F.col("key")).alias("base_name"), last_suffix(F.col("key")).alias("suffix")
    )


def filter_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object keys whose download name is not empty."""
    return manifest.filter_nonempty(_objects(spark, tables_dir))


def build_url_report(spark: SparkSession, tables_dir: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Object keys next to their download URL."""
    named = manifest.filter_nonempty(_objects(spark, tables_dir))
    return named.select("key", build_url(F.col("name"), base).alias("url"))


def filter_sequence_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract names numbered 14 to 352 that end in .csv, with their number."""
    return manifest.filter_sequence_range(_objects(spark, tables_dir))


def first_n_files(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """A sample: the first n selected extract names in text order."""
    return manifest.first_n_files(manifest.filter_sequence_range(_objects(spark, tables_dir)), n)


def sequence_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract numbers 14 to 352 without exactly one selected file."""
    selected = manifest.filter_sequence_range(_objects(spark, tables_dir))
    return manifest.sequence_completeness(spark, selected)


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the sync: source CSV files to copy, with the reason."""
    plan = manifest.sync_plan(_objects(spark, tables_dir), _objects(spark, tables_dir, "landed_objects"))
    return plan.select("key", "reason")


def substitute_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing manifest with unusable objects swapped for prepared files."""
    replacements = read_table(spark, tables_dir, "file_replacements")
    return manifest.substitute_file(_objects(spark, tables_dir), replacements)


def listing_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved text listing parsed into key, size and time."""
    session.prepare(spark)
    return manifest.parse_listing(read_table(spark, tables_dir, "listing_lines"))


def listing_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level objects added, removed or resized since the saved listing."""
    session.prepare(spark)
    saved = manifest.parse_listing(read_table(spark, tables_dir, "listing_lines"))
    return manifest.listing_snapshot_diff(saved, _objects(spark, tables_dir))


# Workbooks ---------------------------------------------------------------------


def excel_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the first sheet of every stored workbook, decoded on executors."""
    session.prepare(spark)
    return scan_workbooks(read_table(spark, tables_dir, "workbook_files"), typed=True)


def extract_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of dates that no listed extract covers."""
    return manifest.extract_calendar_gaps(_objects(spark, tables_dir))


def extract_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the header of each delivered extract differs from the trip header."""
    return header_drift(read_table(spark, tables_dir, "extract_files"))
