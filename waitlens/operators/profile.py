"""Profiling and data-quality aggregates.

Where several exact distinct counts are needed, the facts are first grouped
on the few low-cardinality columns involved (map-side combine), and the
distinct counts run over that much smaller set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions.calendar import utc_date, weekday_name
from waitlens.functions.rounding import round_half_even
from waitlens.functions.stats import (pct, quantiles, sample_excess_kurtosis,
                                      sample_skewness)
from waitlens.functions.text import strip_ws
from waitlens.operators.frames import with_group_total
from waitlens.operators.joins import OBSERVATION_COLUMNS, with_zone


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows and distinct parks, ride names, countries, continents and days; date range."""
    combos = (clean.groupBy("park_name", "ride_name", "country", "continent",
                            utc_date("timestamp").alias("d")).count())
    return combos.agg(
        F.sum("count").alias("rows"), F.count_distinct("park_name").alias("parks"),
        F.count_distinct("ride_name").alias("ride_names"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("continent").alias("continents"),
        F.count_distinct("d").alias("days"), F.min("d").alias("first_date"),
        F.max("d").alias("last_date"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-NULL and NULL counts, NULL share and distinct values.

    One single-column aggregate per column, so each reads only its own
    Parquet column; together they read the table once.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        parts.append(df.select(field.name).agg(
            F.count(F.lit(1)).alias("rows"), F.count(c).alias("non_null"),
            F.count_distinct(c).alias("distinct_values"))
            .select(F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"), "non_null",
                    (F.col("rows") - F.col("non_null")).alias("nulls"),
                    round_half_even(pct(F.col("rows") - F.col("non_null"), F.col("rows")), 2)
                    .alias("null_pct"), "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def describe_waits(clean: DataFrame) -> DataFrame:
    """Count, mean, sample std, extremes, percentiles, G1 skewness and G2 kurtosis."""
    w = F.col("wait_time")
    one = clean.agg(F.count(w).alias("count"), F.avg(w).alias("mean"),
                    F.stddev_samp(w).alias("std"), F.min(w).alias("min"),
                    quantiles(w, PERCENTILES).alias("q"), F.max(w).alias("max"),
                    sample_skewness(w).alias("skewness"),
                    sample_excess_kurtosis(w).alias("kurtosis"))
    names = ("p25", "p50", "p75", "p90", "p95", "p99")
    return one.select("count", "mean", "std", "min",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
                      "max", "skewness", "kurtosis")


def status_distribution(obs: DataFrame) -> DataFrame:
    """Rows and share of each status value per park."""
    g = obs.groupBy("park_name", "status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("park_name"))
    return g.withColumn("pct", pct(F.col("rows"), total))


def outlier_report(obs: DataFrame, threshold: int = 300, k: int = 10) -> DataFrame:
    """Parks with the most waits above ``threshold`` (strict)."""
    w = F.col("wait_time")
    out = F.when(w > threshold, w)
    g = (obs.where(w.isNotNull()).groupBy("park_name")
         .agg(F.count(F.lit(1)).alias("n"), F.count(out).alias("outliers"),
              F.avg(out).alias("mean_outlier"), F.max(out).alias("max_outlier")))
    return (g.where(F.col("outliers") > 0)
            .select("park_name", "outliers", pct(F.col("outliers"), F.col("n")).alias("pct"),
                    "mean_outlier", "max_outlier")
            .orderBy(F.desc("outliers"), "park_name").limit(k))


def quality_report(obs: DataFrame, config: DataFrame) -> DataFrame:
    """One-row audit: duplicates, bad waits, event presence, weekday mismatches, zones."""
    keys = [c for c in OBSERVATION_COLUMNS if c != "measurement_id"]
    groups = with_zone(obs.groupBy(*keys).count(), config)
    w, n = F.col("wait_time"), F.col("count")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n).otherwise(0)), F.lit(0))

    has_event = strip_ws(F.coalesce("evento", F.lit(""))) != ""
    mismatch = F.col("weekday") != weekday_name(utc_date("timestamp"))
    return groups.agg(
        rows_where(F.lit(True)).alias("rows"),
        (rows_where(F.lit(True)) - F.count(F.lit(1))).alias("exact_duplicates"),
        rows_where(w.isNull()).alias("null_waits"), rows_where(w < 0).alias("negative_waits"),
        rows_where(w > 300).alias("waits_over_300"), rows_where(has_event).alias("with_event"),
        rows_where(~has_event).alias("without_event"),
        rows_where(mismatch).alias("weekday_mismatch"),
        rows_where(F.col("timezone").isNull()).alias("missing_local_hour"))


def low_coverage_parks(clean: DataFrame, min_days: int = 50) -> DataFrame:
    """Parks observed on fewer than ``min_days`` distinct UTC dates."""
    g = clean.groupBy("park_name").agg(F.count_distinct(utc_date("timestamp")).alias("days"))
    return g.where(F.col("days") < min_days).orderBy("days", "park_name")


def parks_per_group(clean_ops: DataFrame) -> DataFrame:
    """Distinct observed parks per continent and per operator."""
    combos = clean_ops.select("park_name", "continent", "operator").distinct()
    g = combos.groupingSets([["continent"], ["operator"]], "continent", "operator").agg(
        F.count_distinct("park_name").alias("parks"), F.grouping_id().alias("gid"))
    by_continent = F.col("gid") == 1
    return g.select(F.when(by_continent, F.lit("continent")).otherwise(F.lit("operator"))
                    .alias("grouping"),
                    F.when(by_continent, F.col("continent")).otherwise(F.col("operator"))
                    .alias("value"), "parks")


def tier_coverage(clean: DataFrame) -> DataFrame:
    """Rows and share per tier, with rides lacking a tier as their own (NULL) row."""
    g = with_group_total(clean.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")),
                         "rows", "total")
    return g.select("tier", "rows", pct(F.col("rows"), F.col("total")).alias("pct"))


def value_counts(clean: DataFrame) -> DataFrame:
    """Rows per distinct wait value: the small table the shape analyses run on."""
    return clean.groupBy("wait_time").agg(F.count(F.lit(1)).alias("n"))


def wait_histogram(clean: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins from the minimum to the maximum wait, empty bins included.

    Bin ``i`` covers ``[a + i*w, a + (i+1)*w)`` and the last bin also holds the
    maximum.  The index from ``floor((v - a) / w)`` is corrected against the
    edges themselves so that floating error never moves a value across one.
    """
    every = Window.partitionBy()
    counts = (value_counts(clean)
              .withColumn("a", F.min("wait_time").over(every).cast("double"))
              .withColumn("b", F.max("wait_time").over(every).cast("double"))
              .withColumn("w", (F.col("b") - F.col("a")) / bins))
    v = F.col("wait_time").cast("double")
    a, width = F.col("a"), F.col("w")
    raw = F.when(width > 0, F.floor((v - a) / width)).otherwise(0).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    fixed = (F.when((raw > 0) & (v < a + raw * width), raw - 1)
             .when((width > 0) & (raw < bins - 1) & (v >= a + (raw + 1) * width), raw + 1)
             .otherwise(raw))
    per_bin = (counts.withColumn("bin", fixed).groupBy("bin")
               .agg(F.sum("n").alias("rows"), F.first("a").alias("a"), F.first("w").alias("w")))
    # At most ``bins`` rows: gather them into one map, then lay out every bin.
    one = per_bin.agg(F.first("a").alias("a"), F.first("w").alias("w"),
                      F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("m"))
    laid = one.select("a", "w", "m", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return laid.select(
        "bin", (a + F.col("bin") * width).alias("lower"),
        (a + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.try_element_at("m", F.col("bin")), F.lit(0)).cast("long").alias("rows"))


def box_stats(clean: DataFrame, by: str | list[str] = "operator") -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group, by median.

    Runs on per-(group, wait) counts, so the facts are read and combined once;
    quantiles use the counts as frequencies.
    """
    keys = [by] if isinstance(by, str) else list(by)
    counts = clean.groupBy(*keys, "wait_time").agg(F.count(F.lit(1)).alias("n"))
    q = counts.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.percentile("wait_time", [0.25, 0.5, 0.75], F.col("n")).alias("q"))
    q = q.select(*keys, "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = counts.join(q, keys)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("wait_time")
    return (j.groupBy(*keys, "rows", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                 F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                 F.sum(F.when((v < lo) | (v > hi), F.col("n")).otherwise(0))
                 .cast("long").alias("outliers"))
            .orderBy("median", *keys))


def wait_density(clean: DataFrame, by: str = "operator", grid: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points, Scott's bandwidth.

    Works on per-(group, wait) counts: the sum over waits becomes a sum over
    distinct values weighted by their counts, so its cost does not grow with
    the number of facts.
    """
    counts = clean.groupBy(by, "wait_time").agg(F.count(F.lit(1)).alias("c"))
    v = F.col("wait_time").cast("double")
    mom = counts.groupBy(by).agg(F.sum("c").alias("n"),
                                 (F.sum(F.col("c") * v) / F.sum("c")).alias("mean"),
                                 F.min(v).alias("vmin"), F.max(v).alias("vmax"))
    spread = (counts.join(mom, by).groupBy(by, "n", "vmin", "vmax")
              .agg(F.sum(F.col("c") * (v - F.col("mean")) ** 2).alias("ss")))
    groups = (spread.withColumn("s", F.sqrt(F.col("ss") / (F.col("n") - 1)))
              .where((F.col("n") >= 2) & (F.col("s") > 0))
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    points = (groups.select(by, "n", "h", "vmin", "vmax",
                            F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
              .withColumn("lo", F.col("vmin") - 2 * F.col("h"))
              .withColumn("x", F.col("lo") + F.col("point")
                          * ((F.col("vmax") + 2 * F.col("h")) - F.col("lo")) / (grid - 1)))
    k = F.col("c") * F.exp(-((F.col("x") - v) ** 2) / (2 * F.col("h") ** 2))
    dens = (points.join(counts, by).groupBy(by, "point", "x", "n", "h")
            .agg(F.sum(k).alias("ksum")))
    return dens.select(by, F.col("point").cast("int").alias("point"), "x",
                       (F.col("ksum") / (F.col("n") * F.col("h") * F.sqrt(F.lit(2 * 3.141592653589793))))
                       .alias("density"))


def collection_summary(wait_times: DataFrame, rides: DataFrame, parks: DataFrame) -> DataFrame:
    """Rows and last save time per registered park, plus a total row with active parks.

    Facts are reduced to one row per ride id before the join to rides; the
    park rows and the total row come from one grouping-sets aggregate.
    """
    per_ride = wait_times.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("timestamp").alias("last"))
    per_park = (per_ride.join(rides.select("ride_id", "park_id"), "ride_id")
                .groupBy("park_id").agg(F.sum("n").alias("n"), F.max("last").alias("last")))
    rows = (parks.select("park_id", "park_name").join(per_park, "park_id", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    g = rows.groupingSets([["park_id", "park_name"], []], "park_id", "park_name").agg(
        F.sum("n").cast("long").alias("rows"), F.max("last").alias("last_saved"),
        F.count_if(F.col("n") > 0).alias("active"), F.grouping_id().alias("gid"))
    return g.select("park_id", "park_name", "rows", "last_saved",
                    F.when(F.col("gid") > 0, F.col("active")).cast("long").alias("active_parks"))


def approx_park_wait_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 per park and UTC date (rank error 1/accuracy)."""
    g = clean.groupBy("park_name", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("wait_time", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("park_name", "date", "rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_daily_distinct_rides(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct rides (HyperLogLog++) per park and UTC date."""
    return obs.groupBy("park_name", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ride_id", rsd).alias("distinct_rides"))
