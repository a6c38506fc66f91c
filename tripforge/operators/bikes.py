"""Per-bike sequences: where a bike was moved between two hires.

Consecutive trips of a bike are found with a window, but the window is keyed
by (bike, day of hire) rather than by bike alone, so one very busy bike is
spread over many tasks. The first trip of each day then takes its
predecessor from a table holding the last trip of every (bike, day); that
table has at most one row per bike and calendar day, so its window per bike
is bounded by the calendar, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import (
    BIKE_ID,
    END_DATE,
    END_STATION_ID,
    HEADER,
    RENTAL_ID,
    START_DATE,
    START_STATION_ID,
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def trip_order_key() -> Column:
    """Total order of a bike's trips: Start Date, Rental Id, then the other columns.

    Each column is preceded by its NULL flag, so NULLs sort last everywhere.
    """
    ordered = [START_DATE, RENTAL_ID] + [h for h in HEADER if h not in (START_DATE, RENTAL_ID)]
    parts = []
    for i, name in enumerate(ordered):
        parts.append(_c(name).isNull().alias(f"n{i}"))
        parts.append(_c(name).alias(f"v{i}"))
    return F.struct(*parts)


def bike_relocation_gaps(trips: DataFrame) -> DataFrame:
    """Pairs of consecutive hires of a bike where it moved between them.

    Repeated typed rows count once. A pair qualifies when the earlier trip's
    end station and the later trip's start station are both known and differ.
    """
    # Dealt once by bike and day, which serves the distinct rows, the window and the last trips.
    distinct = (
        trips.select(*[_c(h) for h in HEADER], F.to_date(_c(START_DATE)).alias("part"))
        .where(_c(BIKE_ID).isNotNull() & _c(START_DATE).isNotNull())
        .repartition(_c(BIKE_ID), F.col("part"))
        .distinct()
        .withColumn("ord", trip_order_key())
    )
    previous = F.struct(
        _c(RENTAL_ID).alias("rental_id"), _c(END_STATION_ID).alias("end_station"), _c(END_DATE).alias("end_date")
    )
    in_part = Window.partitionBy(_c(BIKE_ID), F.col("part")).orderBy(F.col("ord"))
    with_prev = distinct.withColumns(
        {"prev": F.lag(previous).over(in_part), "first_in_part": F.row_number().over(in_part) == 1}
    )

    # Last trip of every (bike, day), then the one of the bike's previous day with trips.
    last_of_part = distinct.groupBy(_c(BIKE_ID).alias("bike"), F.col("part")).agg(
        F.max_by(previous, F.col("ord")).alias("last")
    )
    by_bike = Window.partitionBy("bike").orderBy("part")
    carried = last_of_part.select("bike", "part", F.lag("last").over(by_bike).alias("carried"))

    joined = with_prev.join(
        carried.withColumnRenamed("part", "c_part"),
        (_c(BIKE_ID) == F.col("bike")) & (F.col("part") == F.col("c_part")) & F.col("first_in_part"),
        "left",
    )
    pairs = joined.withColumn("before", F.when(F.col("first_in_part"), F.col("carried")).otherwise(F.col("prev")))
    moved = (
        F.col("before.end_station").isNotNull()
        & _c(START_STATION_ID).isNotNull()
        & (F.col("before.end_station") != _c(START_STATION_ID))
    )
    return pairs.where(moved).select(
        _c(BIKE_ID).alias("bike_id"),
        F.col("before.rental_id").alias("prev_rental_id"),
        _c(RENTAL_ID).alias("next_rental_id"),
        F.col("before.end_station").alias("from_station"),
        _c(START_STATION_ID).alias("to_station"),
        F.col("before.end_date").alias("moved_after"),
        _c(START_DATE).alias("moved_before"),
    )
