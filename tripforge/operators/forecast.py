"""Daily hire forecast per start station, for rebalancing plans.

The model is a seasonal average: the forecast for a station on a future day
is the mean number of hires on the same weekday over the operating days of
the last `weeks` weeks of history, with a station's days without hires
counted as zero. An operating day is one with hires anywhere that, where the
caller knows them, is among the days the extracts cover. Days seen only
through a few late lines then do not pull the averages towards zero.

It is built from one aggregation to (station, day) counts, a per-day table
of the window (at most `weeks * 7` rows) and one aggregation to (station,
weekday) sums, so the work is a few shuffles of small aggregates whatever
the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import START_DATE, START_STATION_ID


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _iso_weekday(day: Column) -> Column:
    return (F.dayofweek(day) + 5) % 7 + 1


def daily_station_hires(trips: DataFrame) -> DataFrame:
    """Hires per (station_id, day); only days with hires appear."""
    return (
        trips.where(_c(START_STATION_ID).isNotNull() & _c(START_DATE).isNotNull())
        .groupBy(_c(START_STATION_ID).alias("station_id"), F.to_date(_c(START_DATE)).alias("day"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )


def station_demand_forecast(
    trips: DataFrame, horizon_days: int = 7, weeks: int = 4, covered: DataFrame | None = None
) -> DataFrame:
    """Forecast hires for each active station on each of the next `horizon_days` days.

    History ends at the last hire date in the data. A station is active when
    it has a hire in the last `weeks` weeks. Returns station_id, day, weekday
    (1 Monday .. 7 Sunday), forecast (mean hires on the operating days of
    that weekday in the window; 0 when there are none) and history_days (how
    many operating days the mean is over).
    """
    daily = daily_station_hires(trips)
    # One value for the whole data set, planned as a scalar subquery.
    last_day = daily.agg(F.max("day")).scalar()
    recent = daily.where(F.col("day") > F.date_sub(last_day, weeks * 7))

    system = recent.groupBy("day").agg(F.sum("hires").alias("total"))
    if covered is not None:
        system = system.join(covered.select("day").distinct(), "day", "left_semi")
    operating = system.select("day", _iso_weekday(F.col("day")).alias("weekday"))
    history = operating.groupBy("weekday").agg(F.count(F.lit(1)).alias("history_days"))
    sums = (
        recent.join(operating, "day")
        .groupBy("station_id", "weekday")
        .agg(F.sum("hires").alias("hires"))
    )

    future = (
        recent.select("station_id")
        .distinct()
        .select("station_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead"))
        .select("station_id", F.date_add(last_day, F.col("ahead")).alias("day"))
        .withColumn("weekday", _iso_weekday(F.col("day")))
    )
    with_history = future.join(history, "weekday", "left").join(sums, ["station_id", "weekday"], "left")
    days_seen = F.coalesce(F.col("history_days"), F.lit(0))
    return with_history.select(
        "station_id",
        "day",
        "weekday",
        F.when(days_seen > 0, F.coalesce(F.col("hires"), F.lit(0)) / days_seen)
        .otherwise(F.lit(0.0))
        .alias("forecast"),
        days_seen.cast("int").alias("history_days"),
    )


def forecast_backtest(trips: DataFrame, covered: DataFrame, windows: tuple[int, ...] = (1, 2, 4, 8), held_out_days: int = 14) -> DataFrame:
    """Error of the weekday average on the last covered days, per window length in weeks.

    Each station's hires on a held-out day are compared with its mean on the
    last covered days before it on the same weekday, as many as the window has
    weeks. `covered` holds the days that the extracts cover; days without an
    earlier one on their weekday are not held out. Repeated trips count once.
    """
    spark = trips.sparkSession
    # The calendar has one row per covered day.
    by_weekday = Window.partitionBy(_iso_weekday(F.col("day"))).orderBy("day")
    calendar = covered.select("day").distinct().withColumns({"place": F.row_number().over(by_weekday), "weekday": _iso_weekday(F.col("day"))})
    held_out = calendar.orderBy(F.desc("day")).limit(held_out_days).where("place > 1")
    lengths = spark.createDataFrame([(w,) for w in windows], "window_weeks int")
    each_length = F.explode(F.array(*map(F.lit, windows))).alias("window_weeks")
    wanted = held_out.select(F.col("day").alias("target"), "weekday", F.col("place").alias("target_place"), each_length)
    earlier = F.col("place").between(F.col("target_place") - F.col("window_weeks"), F.col("target_place"))
    compared = wanted.join(calendar, "weekday").where(earlier).select(
        "window_weeks", "target", "day", F.least("window_weeks", F.col("target_place") - 1).alias("days"))

    hired = trips.where(_c(START_STATION_ID).isNotNull()).withColumn("day", F.to_date(_c(START_DATE)))
    daily = daily_station_hires(hired.join(compared.select("day").distinct(), "day", "left_semi").drop("day").distinct())
    actual = F.col("day") == F.col("target")
    errors = (
        daily.join(compared, "day")
        .groupBy("window_weeks", "station_id", "target")
        .agg(F.sum(F.when(actual, F.col("hires")).otherwise(0)).alias("hires"), F.sum(F.when(~actual, F.col("hires") / F.col("days")).otherwise(0.0)).alias("forecast"))
        .withColumn("error", F.abs(F.col("forecast") - F.col("hires")))
        .groupBy("window_weeks")
        .agg(F.sum("hires").alias("hires"), F.sum("error").alias("abs_error"), F.sum(F.col("error") * F.col("error")).alias("squared_error"))
    )
    filled = lengths.join(errors, "window_weeks", "left").na.fill(0, ["hires", "abs_error", "squared_error"])
    return filled.withColumn("wape", F.when(F.col("hires") > 0, F.col("abs_error") / F.col("hires")))
