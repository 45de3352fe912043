"""Analysis jobs over the collected measurements.

Each job takes ``(spark, location)``, where ``location`` is the folder that
holds the tables as ``<name>.parquet``, plus keyword thresholds that default
to the published values.  Jobs return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.calendar import (local_date, local_hour, utc_date, utc_hour,
                                         week_start, weekday_name, weekday_num)
from waitlens.functions.rounding import round_half_even
from waitlens.operators import clean as cl
from waitlens.operators import events as ev
from waitlens.operators import joins as jn
from waitlens.operators import monitoring as mo
from waitlens.operators import patterns as pt
from waitlens.operators import profile as pf
from waitlens.operators import topk as tk
from waitlens.operators.reports import DEFAULT_AS_OF
from waitlens.sources import config as cfg
from waitlens.sources.sinks import write_single_csv
from waitlens.sources.tables import Tables
from waitlens.sources.tables import table_row_counts as _table_row_counts


# ---------------------------------------------------------------- shared bases

def scoped(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int | None = None,
           operating_only: bool = False) -> Tables:
    """The tables, with measurements of the last ``days`` before ``as_of`` or of operating rides only.

    Every job over clean observations takes these parameters; by default nothing is left out.
    """
    t = Tables(spark, location)
    if days is not None or operating_only:
        t.wait_times = cl.filter_observations(t.wait_times, as_of, days, operating_only)
    return t


def of_rides(t: Tables, chosen: Column) -> Tables:
    """Leave only the chosen rides and their measurements, so that copies are sought among these alone."""
    t.rides = t.rides.where(chosen)
    t.wait_times = t.wait_times.join(t.rides.select("ride_id").distinct(), "ride_id", "left_semi")
    return t


def obs_of(t: Tables) -> DataFrame:
    return jn.observations(t.wait_times, t.rides, t.parks)


def clean_of(t: Tables, high: int = 300) -> DataFrame:
    return cl.clean_measurements(t.wait_times, t.rides, t.parks, t.park_config, high)


def clean_ops_of(t: Tables) -> DataFrame:
    return jn.with_operator(clean_of(t), t.park_config)


def flagged_of(t: Tables, with_operator: bool = False) -> DataFrame:
    base = clean_ops_of(t) if with_operator else clean_of(t)
    return ev.with_event_flags(base, t.park_config)


# ---------------------------------------------------------------- scans, dims

def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Typed scan of every table; row count of each."""
    return _table_row_counts(spark, location)


def load_park_config(spark: SparkSession, location: str) -> DataFrame:
    return cfg.load_park_config(Tables(spark, location).park_config)


def park_event_list(spark: SparkSession, location: str) -> DataFrame:
    return cfg.park_event_list(Tables(spark, location).park_config)


def event_calendar(spark: SparkSession, location: str) -> DataFrame:
    return cfg.event_calendar(Tables(spark, location).park_config)


def event_calendar_summary(spark: SparkSession, location: str) -> DataFrame:
    return ev.event_calendar_summary(cfg.event_calendar(Tables(spark, location).park_config))


def park_operators(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return jn.park_operators(t.parks, t.park_config)


def tier_sheet_tiers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return jn.tier_sheet_tiers(t.rides, t.parks, t.tier_sheet)


# ---------------------------------------------------------------- base relations

def observations(spark: SparkSession, location: str) -> DataFrame:
    """Each measurement joined to its ride and park."""
    return obs_of(Tables(spark, location))


def recent_observations(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 90,
                        operating_only: bool = False) -> DataFrame:
    """Observations with a wait from the last ``days`` before ``as_of``, not cleaned."""
    return obs_of(scoped(spark, location, as_of, days, operating_only)).where(F.col("wait_time").isNotNull())


def clean_observations(spark: SparkSession, location: str, high: int = 300, **scope) -> DataFrame:
    """Capped, located and de-duplicated observations."""
    return clean_of(scoped(spark, location, **scope), high)


def cleaning_report(spark: SparkSession, location: str, high: int = 300) -> DataFrame:
    """Rows removed by each cleaning step."""
    t = Tables(spark, location)
    return cl.cleaning_report(obs_of(t), t.park_config, high)


def calendar_columns(spark: SparkSession, location: str) -> DataFrame:
    """UTC calendar attributes and the park-local hour and date of each observation."""
    t = Tables(spark, location)
    o = jn.with_zone(obs_of(t), t.park_config)
    d = utc_date("timestamp")
    return o.select(
        "measurement_id", "park_id", d.alias("utc_date"), utc_hour("timestamp").alias("utc_hour"),
        weekday_name(d).alias("weekday_name"), weekday_num(d).alias("weekday_num"),
        F.month(d).alias("month"), (weekday_num(d) >= 5).alias("is_weekend"),
        week_start(d).alias("week_start"),
        local_hour("timestamp", "timezone").alias("local_hour"),
        local_date("timestamp", "timezone").alias("local_date"))


def holiday_flags(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return jn.with_holiday_flag(obs_of(t), t.holidays).select(
        "measurement_id", "park_id", "is_holiday")


def unmapped_parks(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return jn.unmapped_parks(obs_of(t), t.park_config)


def park_geo_summary(spark: SparkSession, location: str, **scope) -> DataFrame:
    t = scoped(spark, location, **scope)
    return jn.park_geo_summary(clean_of(t), t.park_locations)


def untiered_rides(spark: SparkSession, location: str, k: int = 20, **scope) -> DataFrame:
    return tk.untiered_rides(clean_of(scoped(spark, location, **scope)), k)


def tier_worksheet(spark: SparkSession, location: str, min_count: int = 100) -> DataFrame:
    """Well-measured rides with mean wait and count and an empty tier, for manual tiering."""
    base = cl.bound_waits(obs_of(Tables(spark, location)), high=180)
    g = base.groupBy("park_name", "ride_name").agg(F.count(F.lit(1)).alias("mediciones"),
                                                   F.avg("wait_time").alias("m"))
    return (g.where(F.col("mediciones") > min_count)
            .select("park_name", "ride_name", round_half_even("m").alias("avg_wait_min"),
                    "mediciones", F.lit(None).cast("int").alias("tier"))
            .orderBy("park_name", F.desc("avg_wait_min"), "ride_name"))


def export_tier_worksheet(spark: SparkSession, location: str, path: str,
                          min_count: int = 100) -> None:
    """Write the tier worksheet as one header CSV file for manual tiering."""
    write_single_csv(tier_worksheet(spark, location, min_count), path)


# ---------------------------------------------------------------- events

def event_flags(spark: SparkSession, location: str, **scope) -> DataFrame:
    return ev.event_flags(flagged_of(scoped(spark, location, **scope)))


def event_summary(spark: SparkSession, location: str, **scope) -> DataFrame:
    return ev.event_summary(flagged_of(scoped(spark, location, **scope)))


def top_events(spark: SparkSession, location: str, min_count: int = 100, k: int = 15, **scope) -> DataFrame:
    return ev.top_events(flagged_of(scoped(spark, location, **scope)), min_count, k)


def event_mean_impact(spark: SparkSession, location: str, min_count: int = 100, **scope) -> DataFrame:
    return ev.event_mean_impact(flagged_of(scoped(spark, location, **scope)), min_count)


def event_uplift_ranking(spark: SparkSession, location: str, min_days: int = 3, **scope) -> DataFrame:
    return ev.event_uplift_ranking(flagged_of(scoped(spark, location, **scope)), min_days)


def event_uplift_by_tier(spark: SparkSession, location: str, **scope) -> DataFrame:
    return ev.event_uplift_by_tier(flagged_of(scoped(spark, location, **scope)))


def event_uplift_by_park(spark: SparkSession, location: str, min_days: int = 3, **scope) -> DataFrame:
    return ev.event_uplift_by_park(flagged_of(scoped(spark, location, **scope), True), min_days)


def event_source_audit(spark: SparkSession, location: str, **scope) -> DataFrame:
    return ev.event_source_audit(flagged_of(scoped(spark, location, **scope)))


def hourly_curve_by_event(spark: SparkSession, location: str, **scope) -> DataFrame:
    f = flagged_of(scoped(spark, location, **scope)).where(F.col("tier").isNotNull())
    return pt.hourly_curve(f.withColumn("has_event", F.col("has_any")), ["tier", "has_event"])


# ---------------------------------------------------------------- profiling

def dataset_summary(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.dataset_summary(clean_of(scoped(spark, location, **scope)))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    return pf.column_profile(Tables(spark, location).wait_times)


def describe_waits(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.describe_waits(clean_of(scoped(spark, location, **scope)))


def status_distribution(spark: SparkSession, location: str) -> DataFrame:
    return pf.status_distribution(obs_of(Tables(spark, location)))


def outlier_report(spark: SparkSession, location: str, threshold: int = 300,
                   k: int = 10) -> DataFrame:
    return pf.outlier_report(obs_of(Tables(spark, location)), threshold, k)


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return pf.quality_report(obs_of(t), t.park_config)


def low_coverage_parks(spark: SparkSession, location: str, min_days: int = 50, **scope) -> DataFrame:
    return pf.low_coverage_parks(clean_of(scoped(spark, location, **scope)), min_days)


def parks_per_group(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.parks_per_group(clean_ops_of(scoped(spark, location, **scope)))


def tier_coverage(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.tier_coverage(clean_of(scoped(spark, location, **scope)))


def wait_histogram(spark: SparkSession, location: str, bins: int = 60, **scope) -> DataFrame:
    return pf.wait_histogram(clean_of(scoped(spark, location, **scope)), bins)


def box_stats_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.box_stats(clean_ops_of(scoped(spark, location, **scope)), "operator")


def wait_density_by_operator(spark: SparkSession, location: str, grid: int = 100, **scope) -> DataFrame:
    return pf.wait_density(clean_ops_of(scoped(spark, location, **scope)), "operator", grid)


def collection_summary(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return pf.collection_summary(t.wait_times, t.rides, t.parks)


def approx_park_wait_quantiles(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pf.approx_park_wait_quantiles(clean_of(scoped(spark, location, **scope)))


def approx_daily_distinct_rides(spark: SparkSession, location: str) -> DataFrame:
    return pf.approx_daily_distinct_rides(obs_of(Tables(spark, location)))


# ---------------------------------------------------------------- patterns

def operator_wait_stats(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.wait_stats(clean_ops_of(scoped(spark, location, **scope)), ["operator"])


def tier_wait_stats(spark: SparkSession, location: str, **scope) -> DataFrame:
    c = clean_of(scoped(spark, location, **scope)).where(F.col("tier").isNotNull())
    return pt.wait_stats(c, ["tier"])


def weekday_hour_heatmap(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.weekday_hour_heatmap(clean_of(scoped(spark, location, **scope)))


def tier_local_hour_medians(spark: SparkSession, location: str, **scope) -> DataFrame:
    c = pt.with_utc_calendar(clean_of(scoped(spark, location, **scope)).where(F.col("tier").isNotNull()))
    return pt.median_by(c, ["tier", "weekday_num", "local_hour"])


def hourly_curve_by_tier(spark: SparkSession, location: str, **scope) -> DataFrame:
    c = clean_of(scoped(spark, location, **scope)).where(F.col("tier").isNotNull())
    return pt.hourly_curve(c, ["tier"])


def hourly_curve_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.hourly_curve(clean_ops_of(scoped(spark, location, **scope)), ["operator"])


def weekday_profile_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.weekday_profile(clean_ops_of(scoped(spark, location, **scope)), "operator")


def weekly_trend_by_continent(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.weekly_trend(clean_of(scoped(spark, location, **scope)), ["continent"])


def weekly_active_parks(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.weekly_active_parks(clean_of(scoped(spark, location, **scope)))


def operator_volume(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.operator_volume(clean_ops_of(scoped(spark, location, **scope)))


def parks_within_operator(spark: SparkSession, location: str, min_parks: int = 2, **scope) -> DataFrame:
    return pt.parks_within_operator(clean_ops_of(scoped(spark, location, **scope)), min_parks)


def weekend_uplift(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.weekend_uplift(clean_ops_of(scoped(spark, location, **scope)))


def operator_weekend_uplift(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.operator_weekend_uplift(pt.weekend_uplift(clean_ops_of(scoped(spark, location, **scope))))


def ride_downtime(spark: SparkSession, location: str, min_total: int = 500,
                  k: int = 20) -> DataFrame:
    return pt.ride_downtime(obs_of(Tables(spark, location)), min_total, k)


def operational_downtime(spark: SparkSession, location: str, min_total: int = 200,
                         max_pct: float = 95, k: int = 15) -> DataFrame:
    t = Tables(spark, location)
    return pt.operational_downtime(obs_of(t), t.park_config, min_total, max_pct, k)


def park_tier_profile(spark: SparkSession, location: str, **scope) -> DataFrame:
    return pt.park_tier_profile(clean_of(scoped(spark, location, **scope)))


# ---------------------------------------------------------------- rankings

def top_rides(spark: SparkSession, location: str, min_count: int = 500, k: int = 20) -> DataFrame:
    return tk.top_rides(obs_of(Tables(spark, location)), min_count, k)


def top_headliner_rides(spark: SparkSession, location: str, min_count: int = 200,
                        k: int = 20) -> DataFrame:
    return tk.top_rides(obs_of(Tables(spark, location)), min_count, k, tier=1)


def top_parks_by_volume(spark: SparkSession, location: str, k: int = 10, **scope) -> DataFrame:
    return tk.top_parks_by_volume(clean_of(scoped(spark, location, **scope)), k)


def country_ranking(spark: SparkSession, location: str, min_count: int = 1000, **scope) -> DataFrame:
    return tk.country_ranking(clean_of(scoped(spark, location, **scope)), min_count)


def top_headliners_per_park(spark: SparkSession, location: str, k: int = 8, **scope) -> DataFrame:
    headliners = of_rides(scoped(spark, location, **scope), F.col("tier") == 1)
    return tk.top_headliners_per_park(clean_of(headliners), k)


def peak_times_by_tier(spark: SparkSession, location: str, **scope) -> DataFrame:
    return tk.peak_times_by_tier(clean_of(scoped(spark, location, **scope)))


def peak_park_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    return tk.peak_park_by_operator(clean_ops_of(scoped(spark, location, **scope)))


def latest_measurements(spark: SparkSession, location: str, n: int = 800) -> DataFrame:
    return tk.latest_measurements(Tables(spark, location).wait_times, n)


# ---------------------------------------------------------------- further views

def park_operator_groups(spark: SparkSession, location: str) -> DataFrame:
    """Operator of every registered park with the number of parks it runs."""
    t = Tables(spark, location)
    return jn.park_operator_groups(t.parks, t.park_config)


def sheet_tier_coverage(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Rows and share of clean observations per tier taken from the tier sheet."""
    t = scoped(spark, location, **scope)
    tiered = jn.attach_tiers(clean_of(t), jn.load_tiers(t.tier_sheet))
    return pf.tier_coverage(tiered.withColumn("tier", F.col("sheet_tier")))


def event_labels(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Rows and mean wait per normalised stored event label over clean observations."""
    labelled = ev.normalize_event_label(clean_of(scoped(spark, location, **scope)))
    return labelled.groupBy("event_label").agg(F.count(F.lit(1)).alias("rows"),
                                               F.avg("wait_time").alias("mean_wait"))


def continent_hour_heatmap(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Mean wait per continent, UTC weekday and park-local hour (hours as columns)."""
    return pt.mean_heatmap(clean_of(scoped(spark, location, **scope)), "local_hour", "continent")


def rides_per_park(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Distinct tiered ride names per park and tier over clean observations."""
    c = clean_of(scoped(spark, location, **scope)).where(F.col("tier").isNotNull())
    return c.groupBy("park_name", "tier").agg(F.count_distinct("ride_name").alias("rides"))


def newest_measurements(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """The ten newest observations, as a quick check of the latest collection."""
    return tk.newest_rows(obs_of(Tables(spark, location)), n)


def operating_rows_by_local_hour(spark: SparkSession, location: str) -> DataFrame:
    """Share of operating rows per park-local hour, a plausibility check of the zones."""
    t = Tables(spark, location)
    located = cl.with_local_hour(obs_of(t).where(F.col("status") == "OPERATING"),
                                 t.park_config, how="inner")
    return pt.value_distribution(located, "local_hour")


def status_by_ride(spark: SparkSession, location: str) -> DataFrame:
    """Rows and share of each status per park and ride."""
    return pt.value_distribution(obs_of(Tables(spark, location)), "status",
                                 ["park_name", "ride_name"])


def median_heatmap_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Median wait per operator and park-local hour, UTC weekdays as columns 0-6."""
    return pt.median_heatmap(clean_ops_of(scoped(spark, location, **scope)), "operator")


def headliner_hourly_curves(spark: SparkSession, location: str, k: int = 8,
                            curves: int = 5, **scope) -> DataFrame:
    """Hourly median of the first five of each park's top tier-1 rides."""
    return tk.headliner_curves(clean_of(scoped(spark, location, **scope)), k, curves)


def peak_hour_by_operator(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Per operator, the park-local hour with the highest median wait."""
    return pt.peak_by(clean_ops_of(scoped(spark, location, **scope)), "operator", "local_hour")


def box_stats_by_continent(spark: SparkSession, location: str, **scope) -> DataFrame:
    """Box-plot figures of clean waits per continent, ordered by median."""
    return pf.box_stats(clean_of(scoped(spark, location, **scope)), "continent")


# ---------------------------------------------------------------- single parks and rides

def ride_outages(spark: SparkSession, location: str) -> DataFrame:
    """Every breakdown of every ride with its start, end and length."""
    t = Tables(spark, location)
    return mo.ride_outages(t.wait_times, t.rides)


def park_drilldown(spark: SparkSession, location: str, park_name: str | None = None, **scope) -> DataFrame:
    """Median wait per tier, weekday and local hour of one park, or of each park, on one scale."""
    clean = clean_of(scoped(spark, location, **scope))
    return pt.park_drilldown(clean if park_name is None else clean.where(F.col("park_name") == park_name))


def park_views(spark: SparkSession, location: str, park_name: str, **scope) -> dict[str, DataFrame]:
    """All views of one park by name; an unknown park raises an error that lists the known ones."""
    t = scoped(spark, location, **scope)
    if t.parks.where(F.col("park_name") == park_name).isEmpty():
        known = [r.park_name for r in t.parks.select("park_name").orderBy("park_name").collect()]
        raise ValueError(f"no park named {park_name!r}; there are: {', '.join(known)}")
    clean = clean_of(t).where(F.col("park_name") == park_name)
    return {"profile": pt.park_tier_profile(clean), "heatmap": pt.park_drilldown(clean),
            "tier_curves": pt.hourly_curve(clean.where(F.col("tier").isNotNull()), ["park_name", "tier"]),
            "headliners": tk.top_headliners_per_park(clean, 8), "headliner_curves": tk.headliner_curves(clean, 8, 5)}
