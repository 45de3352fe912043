"""The hand-edited park configuration: park dimension and event lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.calendar import iso_date
from waitlens.functions.rules import DEFAULT_OPERATOR


def read_park_config_json(spark, path: str) -> DataFrame:
    """Read the configuration from its JSON array form (one file, many parks)."""
    from waitlens.sources.schemas import SCHEMAS
    return spark.read.schema(SCHEMAS["park_config"]).option("multiLine", True).json(path)


def load_park_config(config: DataFrame) -> DataFrame:
    """One row per configured park, operator defaulted, events counted.

    ``n_events`` counts every list element, including inverted or unparseable
    ranges, and is 0 for a NULL or empty list.
    """
    return config.select(
        "name", "slug", "entity_id", "continent", "country", "city", "timezone",
        F.coalesce(F.col("operator"), F.lit(DEFAULT_OPERATOR)).alias("operator"),
        F.when(F.col("eventos").isNull(), F.lit(0)).otherwise(F.size("eventos"))
        .cast("int").alias("n_events"),
    )


def park_event_list(config: DataFrame) -> DataFrame:
    """One row per configured event with its 0-based position in the park's list."""
    return (config.select("name", F.posexplode("eventos").alias("position", "e"))
            .select("name", F.col("position").cast("int").alias("position"),
                    F.col("e.nombre").alias("event_name"),
                    F.col("e.desde").alias("desde"), F.col("e.hasta").alias("hasta"))
            .withColumn("starts", iso_date("desde"))
            .withColumn("ends", iso_date("hasta")))


def event_calendar(config: DataFrame) -> DataFrame:
    """One row per park, day and event, both ends inclusive.

    Ranges that do not parse, or that end before they start, give no rows;
    filtering first keeps ``sequence`` from counting backwards.
    """
    events = park_event_list(config).where(
        F.col("starts").isNotNull() & F.col("ends").isNotNull()
        & (F.col("starts") <= F.col("ends")))
    return events.select(
        "name", F.explode(F.sequence("starts", "ends")).alias("date"), "position", "event_name")


def first_event_per_day(calendar: DataFrame) -> DataFrame:
    """The event with the lowest list position for each park name and date."""
    return calendar.groupBy("name", "date").agg(
        F.min_by("event_name", "position").alias("calendar_event"))


def zones(config: DataFrame) -> DataFrame:
    """Time zone per configured park name (names with no zone are left out)."""
    return (config.where(F.col("timezone").isNotNull())
            .groupBy("name").agg(F.min("timezone").alias("timezone")))


def operators(config: DataFrame) -> DataFrame:
    """Configured operator per park name, NULL when the configuration gives none."""
    return config.groupBy("name").agg(F.min("operator").alias("config_operator"))
