"""Watching rides and the collection itself: breakdowns and unmeasured stretches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions.calendar import utc_date
from waitlens.functions.rules import DOWN


def _minutes_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)


def ride_outages(wait_times: DataFrame, rides: DataFrame) -> DataFrame:
    """Every unbroken run of ``DOWN`` measurements with its start, end and length.

    Of measurements stored for the same ride and instant the one with the highest id counts.
    A run is numbered by the other measurements before it, and the measurement that ends it
    carries the same number.  They are counted within each day and the days are then added
    up, so a ride with very many measurements is sorted day by day, not in one task.
    """
    polls = (wait_times.groupBy("ride_id", "timestamp").agg(F.max_by("status", "measurement_id").alias("status"))
             .select("ride_id", "timestamp", utc_date("timestamp").alias("day"),
                     F.when(F.col("status") == DOWN, 0).otherwise(1).alias("up")))
    earlier_days = Window.partitionBy("ride_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (polls.groupBy("ride_id", "day").agg(F.sum("up").alias("n"))
            .select("ride_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("ride_id", "day").orderBy("timestamp")
    numbered = polls.withColumn("so_far", F.sum("up").over(within) - F.col("up")).join(days, ["ride_id", "day"])
    is_down = F.col("up") == 0
    runs = (numbered.groupBy("ride_id", (F.col("earlier") + F.col("so_far")).alias("run"))
            .agg(F.min(F.when(is_down, F.col("timestamp"))).alias("started_at"),
                 F.min(F.when(~is_down, F.col("timestamp"))).alias("ended_at"),
                 F.count_if(is_down).alias("polls_down"))
            .where("polls_down > 0"))
    return runs.join(rides.select("ride_id", "park_id", "ride_name"), "ride_id").select(
        "park_id", "ride_id", "ride_name", "started_at", "ended_at", "polls_down",
        _minutes_between("started_at", "ended_at").alias("minutes"))


def collection_gaps(days: DataFrame, facts: DataFrame) -> DataFrame:
    """The longest stretch of each park-day's opening hours without a measurement.

    ``days`` and ``facts`` are those of :func:`waitlens.operators.reports.park_day_facts`.
    Of equally long stretches the earliest is given.  A park-day that closes before it
    opens has no stretch.
    """
    keys = ["park_id", "report_date"]
    open_days = days.where("opening_time <= closing_time")
    points = (facts.select(*keys, F.col("timestamp").alias("at"), F.lit(1).alias("polled"))
              .union(open_days.select(*keys, "opening_time", F.lit(0)))
              .groupBy(*keys, "at").agg(F.max("polled").alias("polled")))

    def stretch(start: str, end: str) -> Column:
        return F.struct(_minutes_between(start, end).alias("minutes"), (-F.unix_micros(start)).alias("from"))

    following = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    inner = (points.withColumn("next", following).groupBy(*keys)
             .agg(F.sum("polled").alias("poll_times"), F.max("at").alias("last"),
                  F.max(F.when(F.col("next").isNotNull(), stretch("at", "next"))).alias("inner")))
    longest = F.when(F.col("last").isNotNull(), F.greatest("inner", stretch("last", "closing_time")))
    return (days.join(inner, keys, "left").withColumn("longest", longest)
            .select(*keys, F.coalesce("poll_times", F.lit(0)).cast("long").alias("poll_times"),
                    F.col("longest.minutes").alias("longest_gap_minutes"),
                    F.timestamp_micros(-F.col("longest.from")).alias("gap_start")))
