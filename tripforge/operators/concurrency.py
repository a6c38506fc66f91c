"""Peak number of bikes on hire at once, per day, as a distributed sweep line.

Each trip gives a +1 event at its start and a -1 event at its end (trips are
half-open). Events at the same instant are summed first, so the running sum
over instants is exactly the level at each instant, with a trip that ends at
t and one that starts at t never counted together. The running sum is
computed in two steps so no task sees more than one hour of instants:

1. within each hour, a running sum ordered by time (a window per hour);
2. the hour's starting level: the totals of all earlier days (a running sum
   over a table with one row per day) plus the day's earlier hours (a window
   per day over at most 24 rows).

A zero event at every midnight between the first and the last event makes
every day hold at least one event, so the level during a day with no starts
or ends (a bike out all day) is still seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import END_DATE, HEADER, START_DATE


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def concurrent_rentals_peak(trips: DataFrame) -> DataFrame:
    """Per calendar day with any trip ongoing, the largest number ongoing at once."""
    spans = (
        trips.select(*[_c(h) for h in HEADER])
        .distinct()
        .where(_c(START_DATE).isNotNull() & _c(END_DATE).isNotNull() & (_c(END_DATE) > _c(START_DATE)))
        .select(_c(START_DATE).alias("s"), _c(END_DATE).alias("e"))
    )
    # Both events of a trip come from one pass over the trips.
    events = spans.select(
        F.inline(
            F.array(
                F.struct(F.col("s").alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col("e").alias("ts"), F.lit(-1).alias("delta")),
            )
        )
    )
    per_instant = events.groupBy("ts").agg(F.sum("delta").alias("delta"))
    bounds = per_instant.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi"))
    midnights = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        F.col("day").cast("timestamp").alias("ts"), F.lit(0).cast("bigint").alias("delta")
    )
    instants = (
        per_instant.unionByName(midnights)
        .groupBy("ts")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("hour", F.date_trunc("hour", "ts"))
    )

    in_hour = (
        Window.partitionBy("hour")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = instants.withColumn("local_level", F.sum("delta").over(in_hour))

    # Level at the start of each hour: earlier days' totals plus the day's earlier hours.
    hours = instants.groupBy("hour").agg(F.sum("delta").alias("net")).withColumn("day", F.to_date("hour"))
    days = hours.groupBy("day").agg(F.sum("net").alias("day_net"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = days.select("day", F.coalesce(F.sum("day_net").over(earlier_days), F.lit(0)).alias("day_offset"))
    earlier_hours = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.withColumn("in_day", F.coalesce(F.sum("net").over(earlier_hours), F.lit(0))).join(
        day_offsets, "day"
    ).select("hour", (F.col("day_offset") + F.col("in_day")).alias("offset"))

    levels = local.join(offsets, "hour").select(
        F.to_date("ts").alias("day"), (F.col("offset") + F.col("local_level")).alias("level")
    )
    return (
        levels.groupBy("day")
        .agg(F.max("level").cast("bigint").alias("peak"))
        .where(F.col("peak") > 0)
    )
