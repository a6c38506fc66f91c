"""Usage reports over typed trips: date buckets, profiles, stations and bikes.

Every report is a grouped aggregation with a partial (map-side) step, so a hot
station or day is pre-aggregated in each task before the shuffle and the
shuffle carries one row per group and task, not one per trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.operators.filters import DEFAULT_FROM, DEFAULT_STATION, DEFAULT_TO, filter_date_range, filter_station
from tripforge.schema import (
    BIKE_ID,
    DURATION,
    END_DATE,
    END_STATION_ID,
    START_DATE,
    START_STATION_ID,
    START_STATION_NAME,
)

# Bucket units of the dashboard, as `date_trunc` names them; weeks start on Monday.
BUCKET_UNITS = ("hour", "day", "week", "month", "quarter", "year")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _total_duration() -> Column:
    # sum() ignores NULLs and gives NULL when every value is NULL.
    return F.sum(_c(DURATION)).alias("total_duration")


def date_bucket(column: str, unit: str) -> Column:
    """First instant of the bucket holding the time, wall clock."""
    if unit not in BUCKET_UNITS:
        raise ValueError(f"bucket unit must be one of {BUCKET_UNITS}, not {unit!r}")
    return F.date_trunc(unit, _c(column)).cast("timestamp")


def date_bucket_usage(trips: DataFrame, unit: str = "week") -> DataFrame:
    """Trips and total riding time per bucket of hire time; NULL times drop."""
    return (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(date_bucket(START_DATE, unit).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"), _total_duration())
    )


def usage_dashboard(
    trips: DataFrame,
    start: dt.datetime | str = DEFAULT_FROM,
    end: dt.datetime | str = DEFAULT_TO,
    unit: str = "month",
    stations: Sequence[str] | None = (DEFAULT_STATION,),
) -> DataFrame:
    """The dashboard's table: date range, then station list, then date buckets."""
    selected = filter_station(filter_date_range(trips, start, end), stations)
    return date_bucket_usage(selected, unit).orderBy("bucket")


def usage_by_start_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips, total and mean riding time, distinct bikes."""
    return (
        trips.where(_c(START_STATION_ID).isNotNull())
        .groupBy(_c(START_STATION_ID).alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _total_duration(),
            F.avg(_c(DURATION)).alias("mean_duration"),
            F.count_distinct(_c(BIKE_ID)).alias("bikes"),
        )
    )


def start_station_trips(trips: DataFrame) -> DataFrame:
    """Trips per non-NULL start station id."""
    return (
        trips.where(_c(START_STATION_ID).isNotNull())
        .groupBy(_c(START_STATION_ID).alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest start stations, ties by smaller id; rank counts from 1.

    The limit is the feature here. `orderBy().limit()` becomes a per-task
    top-k followed by a merge of k rows per task, never a global sort.
    """
    top = start_station_trips(trips).orderBy(F.desc("trips"), F.asc("station_id")).limit(k)
    order = Window.orderBy(F.desc("trips"), F.asc("station_id"))
    return top.select(F.row_number().over(order).alias("rank"), "station_id", "trips")


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips and riding time per (start, end) station pair, round trips included."""
    return (
        trips.where(_c(START_STATION_ID).isNotNull() & _c(END_STATION_ID).isNotNull())
        .groupBy(_c(START_STATION_ID).alias("start_id"), _c(END_STATION_ID).alias("end_id"))
        .agg(F.count(F.lit(1)).alias("trips"), _total_duration())
    )


def _station_balance(trips: DataFrame, period: str, of: Callable[[Column], Column]) -> DataFrame:
    """Departures, arrivals and net change of bikes per station and period of their time.

    One pass over the trips gives both events of each, and a single aggregation
    (with a map-side step) replaces a full outer join.
    """

    def event(station: str, time: str, departures: int) -> Column:
        return F.struct(
            _c(station).alias("station_id"),
            of(_c(time)).alias(period),
            F.lit(departures).alias("dep"),
            F.lit(1 - departures).alias("arr"),
        )

    events = F.array(event(START_STATION_ID, START_DATE, 1), event(END_STATION_ID, END_DATE, 0))
    return (
        trips.select(F.inline(events))
        .where(F.col("station_id").isNotNull() & F.col(period).isNotNull())
        .groupBy("station_id", period)
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net change of bikes per station and day."""
    return _station_balance(trips, "day", F.to_date)


def usage_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Trips and mean riding time per hour of the day of hire."""
    return (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(F.hour(_c(START_DATE)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_c(DURATION)).alias("mean_duration"))
    )


def usage_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips and total riding time per ISO weekday of hire (1 Monday .. 7 Sunday)."""
    iso_weekday = ((F.dayofweek(_c(START_DATE)) + 5) % 7 + 1).alias("weekday")
    return (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(iso_weekday)
        .agg(F.count(F.lit(1)).alias("trips"), _total_duration())
    )


def _month(column: str) -> Column:
    return F.trunc(_c(column), "month")


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per month of hire, the share of trips returned to their start station."""
    is_round = (
        _c(START_STATION_ID).isNotNull()
        & _c(END_STATION_ID).isNotNull()
        & (_c(START_STATION_ID) == _c(END_STATION_ID))
    )
    return (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(_month(START_DATE).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(is_round).alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


def yearly_trip_totals(trips: DataFrame) -> DataFrame:
    """Per year of hire: trips, riding time and the change from the year before.

    The window runs over one row per calendar year; a year that follows a gap
    has no change.
    """
    yearly = (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(F.year(_c(START_DATE)).alias("year"))
        .agg(F.count(F.lit(1)).alias("trips"), _total_duration())
    )
    by_year = Window.orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    change = F.when(follows, F.col("trips") - F.lag("trips").over(by_year))
    return yearly.select("year", "trips", "total_duration", change.alias("change"))


def rolling_7day_usage(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per day of hire, and over the `days` calendar days ending that day.

    Each daily count is sent to the days it contributes to and summed there,
    an aggregation that spreads across tasks instead of one ordered window.
    """
    daily = (
        trips.where(_c(START_DATE).isNotNull())
        .groupBy(F.to_date(_c(START_DATE)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "day", "n"
    ).select(
        F.date_add("day", F.col("offset")).alias("day"),
        F.when(F.col("offset") == 0, F.col("n")).otherwise(F.lit(0)).alias("own"),
        F.col("n"),
    )
    return (
        spread.groupBy("day")
        .agg(F.sum("own").cast("bigint").alias("trips"), F.sum("n").cast("bigint").alias("trips_7d"))
        .where(F.col("trips") > 0)
    )


def busiest_hour_per_station(trips: DataFrame) -> DataFrame:
    """For each start station, the hour with most hires (ties: smaller hour)."""
    per_hour = (
        trips.where(_c(START_STATION_ID).isNotNull() & _c(START_DATE).isNotNull())
        .groupBy(_c(START_STATION_ID).alias("station_id"), F.hour(_c(START_DATE)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    best = F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour")))
    return (
        per_hour.groupBy("station_id")
        .agg(best.alias("best"))
        .select("station_id", (-F.col("best.neg_hour")).alias("hour"), F.col("best.trips").alias("trips"))
    )


def dashboard_station_picklist(trips: DataFrame) -> DataFrame:
    """Distinct start station names, spelled exactly, with their trip counts."""
    return (
        trips.where(_c(START_STATION_NAME).isNotNull())
        .groupBy(_c(START_STATION_NAME).alias("name"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def bike_usage_summary(trips: DataFrame) -> DataFrame:
    """Per bike: hires, riding time, first and last hire, distinct start stations."""
    return (
        trips.where(_c(BIKE_ID).isNotNull())
        .groupBy(_c(BIKE_ID).alias("bike_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _total_duration(),
            F.min(_c(START_DATE)).alias("first_hire"),
            F.max(_c(START_DATE)).alias("last_hire"),
            F.count_distinct(_c(START_STATION_ID)).alias("stations"),
        )
    )


def monthly_active_bikes(trips: DataFrame) -> DataFrame:
    """Exact number of distinct bikes hired per month."""
    return (
        trips.where(_c(START_DATE).isNotNull() & _c(BIKE_ID).isNotNull())
        .groupBy(_month(START_DATE).alias("month"))
        .agg(F.count_distinct(_c(BIKE_ID)).alias("bikes"))
    )


def approx_active_bikes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct bikes per month by HyperLogLog++: a fixed-size sketch per month.

    rsd 0.01 keeps a 5% error bound five standard deviations away, at 16K
    registers (about 12 KB) per month and no shuffle of bike ids.
    """
    return (
        trips.where(_c(START_DATE).isNotNull() & _c(BIKE_ID).isNotNull())
        .groupBy(_month(START_DATE).alias("month"))
        .agg(F.approx_count_distinct(_c(BIKE_ID), rsd).alias("bikes_approx"))
    )


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ride length per month.

    A quantile sketch per month with relative rank error 1/accuracy; each
    returned value is one of the month's durations.
    """
    q = F.percentile_approx(_c(DURATION), [0.5, 0.9, 0.99], accuracy)
    return (
        trips.where(_c(START_DATE).isNotNull() & _c(DURATION).isNotNull())
        .groupBy(_month(START_DATE).alias("month"))
        .agg(q.alias("q"))
        .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# Commuting peaks on weekdays: hire hours 07:00-09:59 and 16:00-18:59.
PEAK_HOURS = (7, 8, 9, 16, 17, 18)


def station_hourly_imbalance(trips: DataFrame) -> DataFrame:
    """Per station and hour of the day: departures, arrivals and net change of bikes.

    Shows which stations drain or fill at which time of day, the pattern a
    rebalancing plan follows.
    """
    return _station_balance(trips, "hour", F.hour)


def commute_peak_share(trips: DataFrame, peak_hours: tuple[int, ...] = PEAK_HOURS) -> DataFrame:
    """Per month of hire: trips, weekday peak-hour trips and their share."""
    start = _c(START_DATE)
    weekday = F.dayofweek(start).between(2, 6)
    peak = weekday & F.hour(start).isin(list(peak_hours))
    return (
        trips.where(start.isNotNull())
        .groupBy(_month(START_DATE).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(peak).alias("peak_trips"))
        .withColumn("share", F.col("peak_trips") / F.col("trips"))
    )
