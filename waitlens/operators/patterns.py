"""Time patterns, group comparisons and reliability of the clean observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions.calendar import WEEKDAYS, utc_date, utc_hour, week_start, weekday_num
from waitlens.functions.rounding import round_half_even
from waitlens.functions.rules import INCIDENT_STATUSES, OPERATING
from waitlens.functions.stats import quantile, quantiles
from waitlens.operators.clean import bound_waits, exclude_non_rides, with_local_hour, within_typical_hours


def with_utc_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """UTC date, hour, weekday number (Monday 0) and week start."""
    d = utc_date(ts)
    return (df.withColumn("utc_date", d).withColumn("utc_hour", utc_hour(ts))
            .withColumn("weekday_num", weekday_num(d)).withColumn("week_start", week_start(d)))


def wait_stats(clean: DataFrame, by: list[str]) -> DataFrame:
    """Rows, mean, median, p25, p75, p95 (one place, halves even) and max per group."""
    w = F.col("wait_time")
    g = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(w).alias("m"),
                               quantiles(w, (0.5, 0.25, 0.75, 0.95)).alias("q"),
                               F.max(w).alias("max_wait"))
    return g.select(*by, "rows", round_half_even("m").alias("mean"),
                    *[round_half_even(F.col("q")[i]).alias(n)
                      for i, n in enumerate(("median", "p25", "p75", "p95"))], "max_wait")


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Mean wait in each of the 168 UTC weekday x hour cells; empty cells NULL."""
    c = with_utc_calendar(clean)
    g = c.groupBy("weekday_num", F.col("utc_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("wait_time").alias("mean_wait"))
    cells = clean.sparkSession.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("weekday_num"), (F.col("id") % 24).cast("int")
        .alias("hour"))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return (cells.join(g, ["weekday_num", "hour"], "left")
            .select("weekday_num", F.element_at(names, F.col("weekday_num") + 1)
                    .alias("weekday_name"), "hour",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mean_wait"))


def median_by(clean: DataFrame, by: list[str]) -> DataFrame:
    return clean.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                  quantile("wait_time", 0.5).alias("median_wait"))


def hourly_curve(clean: DataFrame, by: list[str]) -> DataFrame:
    """Median with quartiles per park-local hour, within each group of ``by``."""
    g = clean.groupBy(*by, "local_hour").agg(
        F.count(F.lit(1)).alias("rows"), quantiles("wait_time", (0.25, 0.5, 0.75)).alias("q"))
    return g.select(*by, "local_hour", "rows", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def weekday_profile(clean: DataFrame, by: str = "operator") -> DataFrame:
    """Median per weekday for every group, all seven days present."""
    c = with_utc_calendar(clean)
    g = median_by(c, [by, "weekday_num"])
    spine = (g.select(by).distinct()
             .select(by, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday_num")))
    return (spine.join(g, [by, "weekday_num"], "left")
            .select(by, "weekday_num", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "median_wait"))


def weekly_trend(clean: DataFrame, by: list[str]) -> DataFrame:
    """Mean, median and rows per Monday-start UTC week."""
    c = with_utc_calendar(clean)
    return c.groupBy(*by, "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("wait_time").alias("mean_wait"),
        quantile("wait_time", 0.5).alias("median_wait"))


def weekly_active_parks(clean: DataFrame) -> DataFrame:
    """Distinct parks per UTC week beside the weekly mean (pre-combined per park-week)."""
    c = with_utc_calendar(clean)
    pw = c.groupBy("week_start", "park_name").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("wait_time").alias("s"))
    return pw.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("parks"), F.sum("n").alias("rows"),
        (F.sum("s") / F.sum("n")).alias("mean_wait"))


def operator_volume(clean_ops: DataFrame) -> DataFrame:
    """Rows, parks, ride names and days per operator, most rows first."""
    combos = (clean_ops.groupBy("operator", "park_name", "ride_name",
                                utc_date("timestamp").alias("d")).count())
    return (combos.groupBy("operator").agg(
        F.sum("count").alias("rows"), F.count_distinct("park_name").alias("parks"),
        F.count_distinct("ride_name").alias("ride_names"), F.count_distinct("d").alias("days"))
        .orderBy(F.desc("rows"), "operator"))


def parks_within_operator(clean_ops: DataFrame, min_parks: int = 2) -> DataFrame:
    """Median per park for operators with at least ``min_parks`` observed parks."""
    g = median_by(clean_ops, ["operator", "park_name"])
    n = F.count(F.lit(1)).over(Window.partitionBy("operator"))
    return (g.withColumn("n_parks", n).where(F.col("n_parks") >= min_parks)
            .select("operator", "park_name", "rows", "median_wait"))


def weekend_uplift(clean_ops: DataFrame) -> DataFrame:
    """Per operator and park: weekend over weekday median, in percent."""
    c = with_utc_calendar(clean_ops)
    wk = F.col("weekday_num") >= 5
    g = c.groupBy("operator", "park_name").agg(
        quantile(F.when(~wk, F.col("wait_time")), 0.5).alias("weekday_median"),
        quantile(F.when(wk, F.col("wait_time")), 0.5).alias("weekend_median"))
    up = F.when(F.col("weekend_median").isNotNull() & (F.col("weekday_median") > 0),
                round_half_even((F.col("weekend_median") / F.col("weekday_median") - 1) * 100))
    return g.withColumn("uplift_pct", up)


def operator_weekend_uplift(uplift: DataFrame) -> DataFrame:
    """Unweighted mean of each operator's rounded park uplifts."""
    return uplift.groupBy("operator").agg(F.count("uplift_pct").alias("parks"),
                                          F.avg("uplift_pct").alias("mean_uplift_pct"))


def downtime(obs: DataFrame, min_total: int = 500, k: int = 20,
             max_pct: float | None = None) -> DataFrame:
    """Share of rows DOWN or CLOSED per park and ride, highest first."""
    g = obs.groupBy("park_name", "ride_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isin(*INCIDENT_STATUSES)).alias("incidents"))
    g = (g.where((F.col("total") > min_total) & (F.col("incidents") > 0))
         .withColumn("pct", round_half_even(100.0 * F.col("incidents") / F.col("total"))))
    if max_pct is not None:
        g = g.where(F.col("pct") < max_pct)
    return g.orderBy(F.desc("pct"), "park_name", "ride_name").limit(k)


def ride_downtime(obs: DataFrame, min_total: int = 500, k: int = 20) -> DataFrame:
    """Downtime over observations with a reported wait."""
    return downtime(obs.where(F.col("wait_time").isNotNull()), min_total, k)


def operational_downtime(obs: DataFrame, config: DataFrame, min_total: int = 200,
                         max_pct: float = 95, k: int = 15) -> DataFrame:
    """Downtime inside typical opening hours, non-rides and near-permanent closures left out."""
    scoped = exclude_non_rides(within_typical_hours(
        with_local_hour(bound_waits(obs, high=180), config, how="inner")))
    return downtime(scoped, min_total, k, max_pct)


def park_tier_profile(clean: DataFrame) -> DataFrame:
    """Per park a total row and one row per tier: rows, days and tiered ride names."""
    combos = (clean.groupBy("park_name", "tier", "ride_name",
                            utc_date("timestamp").alias("d")).count())
    tiered_ride = F.when(F.col("tier").isNotNull(), F.col("ride_name"))
    g = (combos.groupingSets([["park_name"], ["park_name", "tier"]], "park_name", "tier")
         .agg(F.sum("count").alias("rows"), F.count_distinct("d").alias("days"),
              F.count_distinct(tiered_ride).alias("rides"),
              F.grouping_id().alias("gid")))
    g = g.withColumn("is_total", F.col("gid") == 1)
    return (g.where(F.col("is_total") | F.col("tier").isNotNull())
            .select("park_name", "is_total", "tier", "rows", "days", "rides"))



def mean_heatmap(clean: DataFrame, columns: str = "local_hour", facet: str | None = None,
                 values: list | None = None) -> DataFrame:
    """Mean wait per weekday (rows, Monday first) and ``columns`` value, optionally per facet.

    A pivot with a fixed value list, so Spark plans one aggregation and no
    extra pass to find the distinct values.
    """
    c = with_utc_calendar(clean)
    keys = ([facet] if facet else []) + ["weekday_num"]
    vals = values if values is not None else list(range(24))
    return c.groupBy(*keys).pivot(columns, vals).agg(F.avg("wait_time")).orderBy(*keys)


def with_calendar(df: DataFrame, clock: str = "utc", zone: str = "timezone",
                  ts: str = "timestamp") -> DataFrame:
    """Date, hour, weekday name and number, month, weekend flag and week start.

    ``clock='utc'`` reads them in UTC, ``clock='local'`` in the park's zone
    column ``zone`` (NULL where the zone is unknown).
    """
    from waitlens.functions.calendar import local_wall_time, weekday_name
    t = F.col(ts) if clock == "utc" else local_wall_time(ts, zone)
    d = F.to_date(t)
    return (df.withColumn("cal_date", d).withColumn("cal_hour", F.hour(t))
            .withColumn("cal_weekday", weekday_name(d)).withColumn("cal_weekday_num", weekday_num(d))
            .withColumn("cal_month", F.month(d))
            .withColumn("cal_is_weekend", weekday_num(d) >= 5)
            .withColumn("cal_week_start", week_start(d)))


def value_distribution(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Rows and % share of each value of ``col``, overall or within each ``by`` group."""
    keys = list(by or [])
    g = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*keys))
    return g.withColumn("pct", F.col("rows") * 100.0 / total)


def median_heatmap(clean: DataFrame, facet: str | None = None) -> DataFrame:
    """Median wait per park-local hour (rows) and UTC weekday (columns 0-6), per facet."""
    c = with_utc_calendar(clean)
    keys = ([facet] if facet else []) + ["local_hour"]
    return (c.groupBy(*keys).pivot("weekday_num", list(range(7)))
            .agg(quantile("wait_time", 0.5)).orderBy(*keys))


def peak_by(clean: DataFrame, group: str, dimension: str) -> DataFrame:
    """Per ``group``, the ``dimension`` value with the highest median wait.

    Ties go to the smallest value (earliest hour, Monday first, first name).
    """
    from waitlens.operators.topk import top_per_group
    m = clean.groupBy(group, dimension).agg(quantile("wait_time", 0.5).alias("median_wait"))
    return (top_per_group(m, [group], [F.desc("median_wait"), F.asc(dimension)], 1)
            .select(group, dimension, "median_wait"))


def park_drilldown(clean: DataFrame) -> DataFrame:
    """Rows and median wait per park, tier, UTC weekday and local hour while operating.

    ``scale_max``, the 95th percentile of all the park's waits, is the common end of its
    colour scale.  It comes from the same pass as the medians.
    """
    cell = ["park_name", "tier", "weekday_num", "local_hour"]
    operating = (clean.where((F.col("status") == OPERATING) & F.col("tier").isNotNull())
                 .withColumn("weekday_num", weekday_num(utc_date("timestamp"))))
    levels = operating.groupingSets([["park_name"], cell], *cell).agg(
        F.count(F.lit(1)).alias("rows"), quantiles("wait_time", (0.5, 0.95)).alias("q"),
        F.grouping_id().alias("level"))
    whole_park = F.max(F.when(F.col("level") > 0, F.col("q")[1])).over(Window.partitionBy("park_name"))
    return (levels.withColumn("scale_max", whole_park).where("level = 0")
            .select(*cell, "rows", F.col("q")[0].alias("median_wait"), "scale_max"))
