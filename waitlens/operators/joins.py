"""Joins of the fact table to its dimensions and lookups.

Dimension tables (parks, rides, configuration, holidays, locations, tier
sheet) are a few thousand rows at most; they are not hinted, so Catalyst
broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
(with AQE skew splitting) beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions.calendar import utc_date
from waitlens.functions.rules import BRAND_RULES, DEFAULT_BRAND, DEFAULT_OPERATOR
from waitlens.functions.text import first_rule, strip_ws
from waitlens.sources.config import operators, zones

OBSERVATION_COLUMNS = ("measurement_id", "ride_id", "timestamp", "weekday", "status",
                       "wait_time", "evento", "park_id", "ride_name", "tier", "park_name",
                       "country", "continent")


def observations(wait_times: DataFrame, rides: DataFrame, parks: DataFrame) -> DataFrame:
    """Each measurement joined to its ride and park (inner joins).

    A ride id listed under two parks yields one row per park; measurements of
    unknown rides drop out.  Fact columns pass through unchanged.
    """
    r = rides.select("ride_id", "park_id", "ride_name", "tier")
    p = parks.select("park_id", "park_name", "country", "continent")
    return wait_times.join(r, "ride_id").join(p, "park_id").select(*OBSERVATION_COLUMNS)


def with_zone(df: DataFrame, config: DataFrame, how: str = "left") -> DataFrame:
    """Attach the configured IANA zone by exact park name."""
    z = zones(config).withColumnRenamed("name", "park_name")
    return df.join(z, "park_name", how)


def with_operator(df: DataFrame, config: DataFrame) -> DataFrame:
    """Attach the configured operator by exact park name, default ``Independent``."""
    ops = operators(config).withColumnRenamed("name", "park_name")
    return (df.join(ops, "park_name", "left")
            .withColumn("operator", F.coalesce("config_operator", F.lit(DEFAULT_OPERATOR)))
            .drop("config_operator"))


def park_operators(parks: DataFrame, config: DataFrame) -> DataFrame:
    """Operator and keyword brand of every registered park."""
    return (with_operator(parks.select("park_id", "park_name"), config)
            .select("park_id", "park_name", "operator",
                    first_rule("park_name", BRAND_RULES, DEFAULT_BRAND).alias("brand")))


def holiday_keys(holidays: DataFrame) -> DataFrame:
    """Distinct (country, date) pairs: two holidays on one date count once."""
    return (holidays.select(F.col("country").alias("h_country"), F.col("date").alias("h_date"))
            .distinct())


def with_holiday_flag(df: DataFrame, holidays: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``is_holiday`` 1 when the UTC date is a holiday of the park's country, else 0.

    A left join to de-duplicated keys, so the row count never changes.
    """
    keys = holiday_keys(holidays)
    joined = df.join(keys, (df["country"] == keys["h_country"])
                     & (utc_date(df[ts]) == keys["h_date"]), "left")
    return (joined.withColumn("is_holiday", F.when(F.col("h_date").isNotNull(), 1)
                              .otherwise(0).cast("int"))
            .drop("h_country", "h_date"))


def sheet_tiers(sheet: DataFrame) -> DataFrame:
    """Tier sheet keyed by trimmed names; the smallest non-NULL tier wins."""
    return (sheet.select(strip_ws("park_name").alias("sheet_park"),
                         strip_ws("ride_name").alias("sheet_ride"), "tier")
            .groupBy("sheet_park", "sheet_ride").agg(F.min("tier").alias("sheet_tier")))


def tier_sheet_tiers(rides: DataFrame, parks: DataFrame, sheet: DataFrame) -> DataFrame:
    """Each registered ride with the tier assigned in the tier sheet (or NULL)."""
    rp = rides.select("park_id", "ride_id", "ride_name").join(
        parks.select("park_id", "park_name"), "park_id")
    s = sheet_tiers(sheet)
    joined = rp.join(s, (strip_ws(rp["park_name"]) == s["sheet_park"])
                     & (strip_ws(rp["ride_name"]) == s["sheet_ride"]), "left")
    return joined.select("park_id", "ride_id", "ride_name", "sheet_tier")


def unmapped_parks(obs: DataFrame, config: DataFrame) -> DataFrame:
    """Observed park names with no configuration entry, or one without a zone."""
    names = obs.select("park_name").distinct()
    cfg = (config.groupBy("name")
           .agg(F.max(F.col("timezone").isNotNull()).alias("zone_known"))
           .withColumnRenamed("name", "park_name"))
    j = names.join(cfg, "park_name", "left")
    return (j.where(F.col("zone_known").isNull() | ~F.col("zone_known"))
            .select("park_name", F.col("zone_known").isNotNull().alias("has_config"),
                    F.lit(False).alias("has_timezone")))


def park_geo_summary(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean clean wait per park with coordinates; parks without coordinates drop out."""
    means = clean.groupBy("park_name").agg(F.avg("wait_time").alias("mean_wait"))
    return (means.join(locations.select("park_name", "lat", "lon"), "park_name")
            .select("park_name", "mean_wait", "lat", "lon",
                    F.greatest(F.lit(5.0), F.col("mean_wait") / 5.0).alias("radius")))


def park_operator_groups(parks: DataFrame, config: DataFrame) -> DataFrame:
    """Configured operator of every registered park, with the number of parks it runs."""
    named = with_operator(parks.select("park_id", "park_name"), config)
    sizes = named.groupBy("operator").agg(F.count(F.lit(1)).alias("parks"))
    return named.join(sizes, "operator").select("park_id", "park_name",
                                                F.col("operator").alias("operator_group"), "parks")


def load_tiers(sheet: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Tier sheet with trimmed names and, if given, manual corrections by ride name.

    ``overrides`` has ``ride_name, tier``.  Tiers are integers; repeated rows
    collapse to the smallest tier.
    """
    trimmed = sheet.select(strip_ws("park_name").alias("park_name"),
                           strip_ws("ride_name").alias("ride_name"), "tier")
    if overrides is None:
        out = trimmed.withColumn("tier", F.col("tier").cast("int"))
    else:
        fix = overrides.select(F.col("ride_name").alias("_or"), F.col("tier").alias("_ot"))
        out = (trimmed.join(fix, trimmed["ride_name"] == fix["_or"], "left")
               .select("park_name", "ride_name",
                       F.coalesce("_ot", "tier").cast("int").alias("tier")))
    return out.groupBy("park_name", "ride_name").agg(F.min("tier").alias("sheet_tier"))


def attach_tiers(obs: DataFrame, tiers: DataFrame, require: bool = False) -> DataFrame:
    """Attach ``sheet_tier`` by trimmed park and ride names; ``require`` keeps tiered rows only."""
    t = tiers.select(F.col("park_name").alias("_tp"), F.col("ride_name").alias("_tr"),
                     "sheet_tier")
    j = obs.join(t, (strip_ws(obs["park_name"]) == t["_tp"])
                 & (strip_ws(obs["ride_name"]) == t["_tr"]), "left").drop("_tp", "_tr")
    return j.where(F.col("sheet_tier").isNotNull()) if require else j
