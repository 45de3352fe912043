"""Filters and the cleaning step every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.calendar import instant, local_hour
from waitlens.functions.rules import (DEFAULT_HOURS, NON_RIDE_KEYWORDS,
                                     TYPICAL_HOURS)
from waitlens.functions.text import contains_any
from waitlens.operators.joins import OBSERVATION_COLUMNS, observations, with_zone

CLEAN_COLUMNS = OBSERVATION_COLUMNS + ("local_hour",)
# Duplicates are judged on every column but the insertion id.
DEDUP_KEYS = tuple(c for c in CLEAN_COLUMNS if c != "measurement_id")


def filter_observations(obs: DataFrame, as_of=None, days: int | None = None,
                        operating_only: bool = False) -> DataFrame:
    """Non-NULL waits; optionally only the last ``days`` before ``as_of`` and operating rows."""
    out = obs.where(F.col("wait_time").isNotNull())
    if days is not None:
        out = out.where(F.col("timestamp") > instant(as_of) - F.make_dt_interval(F.lit(days)))
    if operating_only:
        out = out.where(F.col("status") == "OPERATING")
    return out


def bound_waits(obs: DataFrame, low: int | None = None, high: int | None = 300) -> DataFrame:
    """Keep non-NULL waits within the inclusive bounds (no lower bound keeps negatives)."""
    cond = F.col("wait_time").isNotNull()
    if low is not None:
        cond = cond & (F.col("wait_time") >= low)
    if high is not None:
        cond = cond & (F.col("wait_time") <= high)
    return obs.where(cond)


def with_local_hour(obs: DataFrame, config: DataFrame, how: str = "left") -> DataFrame:
    """Park-local hour from the configured zone; NULL (or dropped, ``how='inner'``) without one."""
    return (with_zone(obs, config, how)
            .withColumn("local_hour", local_hour("timestamp", "timezone"))
            .drop("timezone"))


def deduplicate(df: DataFrame, keys: tuple[str, ...] = DEDUP_KEYS) -> DataFrame:
    """Drop exact copies, keeping the smallest measurement id of each group.

    A grouped ``min`` combines copies map-side, so even a group of copies that
    holds a large share of all rows never reaches one task whole.
    """
    return (df.groupBy(*keys).agg(F.min("measurement_id").alias("measurement_id"))
            .select(*CLEAN_COLUMNS))


def clean_observations(obs: DataFrame, config: DataFrame, high: int = 300) -> DataFrame:
    """Cap waits at ``high``, attach the local hour (dropping parks without a zone),
    then drop exact duplicates."""
    located = with_local_hour(bound_waits(obs, high=high), config, how="inner")
    return deduplicate(located.select(*CLEAN_COLUMNS))


def clean_measurements(wait_times: DataFrame, rides: DataFrame, parks: DataFrame,
                       config: DataFrame, high: int = 300) -> DataFrame:
    """The clean observations of stored tables.

    Gives the rows of :func:`clean_observations`, but removes copies from the
    facts and from the dimensions before joining them, so that names and
    countries are not part of the shuffled key.
    """
    facts = bound_waits(wait_times, high=high)
    keys = [c for c in OBSERVATION_COLUMNS if c in facts.columns and c != "measurement_id"]
    facts = facts.groupBy(*keys).agg(F.min("measurement_id").alias("measurement_id"))
    joined = observations(facts, rides.select("ride_id", "park_id", "ride_name", "tier").distinct(),
                          parks.select("park_id", "park_name", "country", "continent").distinct())
    return with_local_hour(joined, config, how="inner").select(*CLEAN_COLUMNS)


def cleaning_report(obs: DataFrame, config: DataFrame, high: int = 300) -> DataFrame:
    """Rows removed by the cap, by a missing local hour and by de-duplication.

    One grouped pass: rows are grouped by the duplicate keys plus the two
    filter outcomes, and every count is a sum over those groups.
    """
    flagged = (with_local_hour(obs, config)
               .withColumn("capped_ok", F.coalesce(F.col("wait_time") <= high, F.lit(False)))
               .withColumn("located", F.col("local_hour").isNotNull()))
    g = flagged.groupBy(*DEDUP_KEYS, "capped_ok", "located").agg(F.count(F.lit(1)).alias("n"))
    kept = F.col("capped_ok") & F.col("located")
    out = g.agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.when(~F.col("capped_ok"), F.col("n")).otherwise(0)).alias("removed_by_cap"),
        F.sum(F.when(F.col("capped_ok") & ~F.col("located"), F.col("n")).otherwise(0))
        .alias("removed_by_missing_local_hour"),
        F.sum(F.when(kept, F.col("n") - 1).otherwise(0)).alias("removed_by_duplicates"))
    return out.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in out.columns]
                      ).withColumn("rows_out", F.col("rows_in") - F.col("removed_by_cap")
                                   - F.col("removed_by_missing_local_hour")
                                   - F.col("removed_by_duplicates"))


def typical_hour_range() -> tuple:
    """First and last typical local hour for the row's continent."""
    lo = hi = None
    for continent, first, last in TYPICAL_HOURS:
        cond = F.col("continent") == continent
        lo = F.when(cond, first) if lo is None else lo.when(cond, first)
        hi = F.when(cond, last) if hi is None else hi.when(cond, last)
    return lo.otherwise(DEFAULT_HOURS[0]), hi.otherwise(DEFAULT_HOURS[1])


def within_typical_hours(df: DataFrame) -> DataFrame:
    """Keep rows whose local hour lies in the continent's typical range (inclusive)."""
    lo, hi = typical_hour_range()
    return df.where(F.col("local_hour").between(lo, hi))


def exclude_non_rides(df: DataFrame, keywords: tuple[str, ...] = NON_RIDE_KEYWORDS,
                      col: str = "ride_name") -> DataFrame:
    """Drop attractions whose lower-cased name contains a non-ride keyword."""
    return df.where(~contains_any(col, keywords))
