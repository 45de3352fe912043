"""Insert-if-absent registration of parks, rides and schedules.

Parquet has no ``ON CONFLICT``; each registration is an anti-join of the
candidates against the current table, so the job is idempotent: a rerun
over the same input inserts nothing, and existing rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.operators.frames import join_one_row


def register_parks(parks: DataFrame, config: DataFrame) -> DataFrame:
    """Configured park names missing from ``parks`` (exact text), each with a new id.

    New ids continue after the largest stored id in name order; the set of
    new parks is configuration-sized.
    """
    cand = (config.groupBy("name")
            .agg(F.min_by(F.struct("country", "continent"), "slug").alias("c"))
            .select(F.col("name").alias("park_name"), "c.country", "c.continent"))
    new = cand.join(parks.select("park_name"), "park_name", "left_anti")
    top = parks.agg(F.coalesce(F.max("park_id"), F.lit(0)).alias("_max"))
    ordered = new.agg(F.array_sort(F.collect_list(F.struct("park_name", "country", "continent")))
                      .alias("p"))
    ranked = join_one_row(ordered.select(F.posexplode("p").alias("i", "p")), top)
    return ranked.select((F.col("_max") + F.col("i") + 1).cast("long").alias("park_id"),
                         "p.park_name", "p.country", "p.continent")


def first_seen_rides(entities: DataFrame, parks: DataFrame) -> DataFrame:
    """Per (park, ride id) of the parsed payloads, the name of the earliest occurrence.

    Occurrences order by poll time, then position; two payloads landed for the
    same instant fall back to the smaller name, so reruns pick the same one.
    """
    resolved = (entities.where(F.col("ride_id") != "").drop("park_id")
                .join(parks.select("park_id", "park_name"), "park_name"))
    first = resolved.groupBy("park_id", "ride_id").agg(
        F.min(F.struct("polled_at", "position", "ride_name")).alias("_f"))
    return first.select("park_id", "ride_id", F.col("_f.ride_name").alias("ride_name"),
                        F.struct("_f.polled_at", "_f.position").alias("first_seen"))


def register_rides(rides: DataFrame, entities: DataFrame, parks: DataFrame) -> DataFrame:
    """(park, ride) pairs of the payloads absent from ``rides``; first name seen wins."""
    seen = first_seen_rides(entities, parks)
    new = seen.join(rides.select("park_id", "ride_id"), ["park_id", "ride_id"], "left_anti")
    return new.select("park_id", "ride_id", "ride_name", F.lit(None).cast("int").alias("tier"))


def register_schedules(schedules: DataFrame, parsed: DataFrame, parks: DataFrame) -> DataFrame:
    """Parsed park-days absent from ``schedules``; the earliest fetch wins per park-day."""
    resolved = parsed.join(parks.select("park_id", "park_name"), "park_name")
    first = resolved.groupBy("park_id", F.col("requested_date").alias("date")).agg(
        F.min(F.struct("fetched_at", "opening_time", "closing_time")).alias("s"))
    new = first.join(schedules.select("park_id", "date"), ["park_id", "date"], "left_anti")
    return new.select("park_id", "date", "s.opening_time", "s.closing_time")
