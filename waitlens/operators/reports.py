"""The daily park report.

A park-day is one ``park_schedules`` row.  Its facts are the measurements of
the park's rides taken between opening and closing, both inclusive; the
interval may cross midnight.  Spark has no interval index, so each schedule
is expanded to the UTC dates it touches (one or two) and joined to the facts
on ``(park_id, utc_date)`` with the interval as a residual filter: an
equi-join whose keys spread a busy ride over all its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions.calendar import instant, utc_date
from waitlens.functions.rounding import round_half_up
from waitlens.functions.rules import NO_STAR, OPERATING
from waitlens.session import checkpointed

DEFAULT_AS_OF = "2026-05-01 00:00:00"

TOP_RIDE_TYPE = "array<struct<tier:int,rank:int,ride_name:string,avg_wait:double>>"


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def park_days(schedules: DataFrame) -> DataFrame:
    return schedules.select("park_id", F.col("date").alias("report_date"), "opening_time",
                            "closing_time")


def park_day_facts(days: DataFrame, wait_times: DataFrame, rides: DataFrame) -> DataFrame:
    """Measurements of each park-day's rides between opening and closing (inclusive).

    ``days`` has ``park_id, report_date, opening_time, closing_time``.  A ride
    id listed under two parks counts for both; repeated facts count as stored.
    """
    spans = (days.where(F.col("opening_time") <= F.col("closing_time"))
             .select("park_id", "report_date", "opening_time", "closing_time",
                     F.explode(F.sequence(utc_date("opening_time"), utc_date("closing_time")))
                     .alias("utc_day")))
    facts = (wait_times.select("measurement_id", "ride_id", "timestamp", "status", "wait_time")
             .join(rides.select("ride_id", "park_id", "ride_name", "tier"), "ride_id")
             .withColumn("utc_day", utc_date("timestamp")))
    return (facts.join(spans, ["park_id", "utc_day"])
            .where(F.col("timestamp").between(F.col("opening_time"), F.col("closing_time")))
            .select("park_id", "report_date", "measurement_id", "ride_id", "ride_name", "tier",
                    "timestamp", "status", "wait_time"))


def _operating_wait() -> Column:
    return F.when(F.col("status") == OPERATING, F.col("wait_time"))


def ride_hours(facts: DataFrame) -> DataFrame:
    """One row per park-day, ride and UTC hour: the reduced facts every report part reads.

    ``n`` counts rows, ``n_op`` operating rows, ``op_sum``/``op_cnt`` the
    operating waits, ``max_wait`` the largest wait of any status.  A ride's
    name and tier follow from (park, ride id), so grouping by them splits
    nothing.  Reducing first means the facts are read once per report and
    the later aggregates see rides and hours, not measurements.
    """
    op = _operating_wait()
    return facts.groupBy("park_id", "report_date", "ride_id", "ride_name", "tier",
                         F.hour("timestamp").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == OPERATING).alias("n_op"),
        F.sum(op).alias("op_sum"), F.count(op).alias("op_cnt"), F.max("wait_time").alias("max_wait"))


def _mean(total: str = "op_sum", count: str = "op_cnt") -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def park_day_stats(days: DataFrame, rh: DataFrame) -> DataFrame:
    """Rows, rides, operating rows, operating mean and max wait per park-day."""
    agg = rh.groupBy("park_id", "report_date").agg(
        F.sum("n").alias("total_measurements"), F.count_distinct("ride_id").alias("num_rides"),
        F.sum("n_op").alias("operating_count"), _mean().alias("avg_wait"),
        F.max("max_wait").alias("max_wait"))
    j = days.select("park_id", "report_date", "opening_time").join(
        agg, ["park_id", "report_date"], "left")
    return j.select("park_id", "report_date",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("total_measurements", "num_rides", "operating_count")],
                    "avg_wait", "max_wait", "opening_time")


def with_sufficiency(stats: DataFrame, min_collections: int = 6) -> DataFrame:
    """``enough`` when rides > 0 and rows >= rides * ``min_collections`` (pooled test)."""
    n, r = F.col("total_measurements"), F.col("num_rides")
    enough = (r > 0) & (n >= r * min_collections)
    reason = (F.when(r == 0, F.lit("no measurements during opening hours"))
              .otherwise(F.format_string("%d measurements for %d rides, %d needed",
                                         n, r, r * min_collections)))
    return (stats.withColumn("enough", enough)
            .withColumn("skip_reason", F.when(~enough, reason)))


def top_rides_by_tier(rh: DataFrame, n: int = 3, min_count: int = 3) -> DataFrame:
    """Per park-day and tier, the ``n`` ride names with the highest operating mean."""
    g = (rh.where(F.col("tier").isNotNull())
         .groupBy("park_id", "report_date", "tier", "ride_name")
         .agg(F.sum("op_cnt").alias("rows"), _mean().alias("m"))
         .where(F.col("rows") >= min_count)
         .withColumn("avg_wait", round_half_up("m")))
    w = Window.partitionBy("park_id", "report_date", "tier")
    ranked = (g.withColumn("rank", F.row_number().over(
        w.orderBy(F.desc("avg_wait"), F.asc("ride_name"))).cast("int"))
        .withColumn("top", F.max("avg_wait").over(w))
        .where(F.col("rank") <= n))
    return ranked.select(
        "park_id", "report_date", "tier", "rank", "ride_name", "avg_wait",
        F.when(F.col("top") != 0, 100.0 * F.col("avg_wait") / F.col("top"))
        .alias("pct_of_tier_max"))


def star_ride(days: DataFrame, top: DataFrame) -> DataFrame:
    """Best tier-1 ride, else best tier-2 ride, else a dash; tier 3 never stars."""
    firsts = (top.where((F.col("rank") == 1) & F.col("tier").isin(1, 2))
              .groupBy("park_id", "report_date")
              .agg(F.min_by("ride_name", "tier").alias("star"), F.min("tier").alias("star_tier")))
    return (days.select("park_id", "report_date").join(firsts, ["park_id", "report_date"], "left")
            .select("park_id", "report_date",
                    F.coalesce("star", F.lit(NO_STAR)).alias("star_ride"),
                    F.col("star_tier").cast("int").alias("star_tier")))


def star_hourly(rh: DataFrame, stars: DataFrame) -> DataFrame:
    """Hourly operating mean of each park-day's star ride; the first peak hour marked."""
    s = (stars.where(F.col("star_ride") != NO_STAR)
         .select("park_id", "report_date", F.col("star_ride").alias("ride_name")))
    g = (rh.join(s, ["park_id", "report_date", "ride_name"])
         .groupBy("park_id", "report_date", F.col("h").alias("hour"))
         .agg(F.sum("op_cnt").alias("_c"), round_half_up(_mean()).alias("avg_wait"))
         .where(F.col("_c") > 0).drop("_c"))
    w = Window.partitionBy("park_id", "report_date").orderBy(F.desc("avg_wait"), "hour")
    return g.withColumn("is_peak", F.row_number().over(w) == 1)


def daily_kpis(days: DataFrame, rh: DataFrame) -> DataFrame:
    """Peak and best hour by rounded operating mean, their waits, and % rides operating.

    Each ride-hour row is one distinct ride of that hour, so both distinct
    counts become plain counts.
    """
    hourly = (rh.groupBy("park_id", "report_date", "h")
              .agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("n_op") > 0).alias("o"),
                   round_half_up(_mean()).alias("m")))
    has_m = F.col("m").isNotNull()
    kp = hourly.groupBy("park_id", "report_date").agg(
        F.max(F.when(has_m, F.struct("m", (-F.col("h")).alias("nh")))).alias("peak"),
        F.min(F.when(has_m, F.struct("m", "h"))).alias("best"),
        F.max("o").alias("mo"), F.max("t").alias("mt"))
    j = days.select("park_id", "report_date").join(kp, ["park_id", "report_date"], "left")
    return j.select(
        "park_id", "report_date", (-F.col("peak.nh")).cast("int").alias("peak_hour"),
        F.rint("peak.m").cast("int").alias("peak_wait"),
        F.col("best.h").cast("int").alias("best_hour"),
        F.rint("best.m").cast("int").alias("best_wait"),
        F.rint(100.0 * F.col("mo") / F.col("mt")).cast("int").alias("pct_operating"))


def closed_park_days(schedules: DataFrame, queue: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Park-days whose closing has passed and that the queue does not hold yet."""
    known = queue.select("park_id", F.col("report_date").alias("date"))
    return (schedules.where(F.col("closing_time") <= instant(as_of))
            .join(known, ["park_id", "date"], "left_anti")
            .select("park_id", F.col("date").alias("report_date"), "closing_time"))


def due_reports(queue: DataFrame, parks: DataFrame, as_of=DEFAULT_AS_OF,
                grace_minutes: int = 30) -> DataFrame:
    """Pending queue rows whose closing plus grace has passed, oldest first."""
    due = queue.where((F.col("status") == "pending")
                      & (F.col("closing_time") + minutes(grace_minutes) <= instant(as_of)))
    return (due.join(parks.select("park_id", "park_name"), "park_id")
            .select("id", "park_id", "park_name", "report_date", "closing_time")
            .orderBy("closing_time", "id"))


def unscheduled_reports(schedules: DataFrame, queue: DataFrame, parks: DataFrame,
                        as_of=DEFAULT_AS_OF, grace_minutes: int = 30) -> DataFrame:
    """Pending queue rows past closing plus grace whose park-day has no schedule (any more)."""
    due = queue.where((F.col("status") == "pending")
                      & (F.col("closing_time") + minutes(grace_minutes) <= instant(as_of)))
    scheduled = schedules.select("park_id", F.col("date").alias("report_date"))
    return (due.join(parks.select("park_id"), "park_id", "left_semi")
            .join(scheduled, ["park_id", "report_date"], "left_anti"))


def due_park_days(schedules: DataFrame, queue: DataFrame, parks: DataFrame,
                  as_of=DEFAULT_AS_OF, grace_minutes: int = 30) -> DataFrame:
    """Park-days past closing plus grace that are new or still pending, of known parks."""
    q = (queue.groupBy("park_id", F.col("report_date").alias("date"))
         .agg(F.bool_or(F.col("status") == "pending").alias("pending")))
    days = (schedules.where(F.col("closing_time") + minutes(grace_minutes) <= instant(as_of))
            .join(q, ["park_id", "date"], "left")
            .where(F.coalesce("pending", F.lit(True))))
    return park_days(days).join(parks.select("park_id", "park_name"), "park_id")


def daily_reports(days: DataFrame, wait_times: DataFrame, rides: DataFrame,
                  as_of=DEFAULT_AS_OF, min_collections: int = 6) -> DataFrame:
    """One nested report row per park-day with outcome ``done``, ``skipped`` or ``error``.

    ``days`` carries ``park_id, report_date, opening_time, closing_time,
    park_name``.  The facts are reduced to ride-hours, which are written to the
    checkpoint folder when this is called; every part is an aggregate of that
    table keyed by the park-day, and the parts are joined.
    """
    rh = checkpointed(ride_hours(park_day_facts(days, wait_times, rides)))
    stats = with_sufficiency(park_day_stats(days, rh), min_collections)
    top = top_rides_by_tier(rh)
    stars = star_ride(days, top)
    kpis = daily_kpis(days, rh)
    nested = (top.groupBy("park_id", "report_date")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "tier", "rank", "ride_name", "avg_wait"))).alias("top_rides")))
    keys = ["park_id", "report_date"]
    j = (days.select("park_id", "report_date", "park_name").join(stats, keys)
         .join(stars, keys, "left").join(kpis, keys, "left").join(nested, keys, "left"))
    outcome = (F.when(~F.col("enough"), F.lit("skipped"))
               .when(F.col("avg_wait").isNull(), F.lit("error")).otherwise(F.lit("done")))
    reason = (F.when(~F.col("enough"), F.col("skip_reason"))
              .when(F.col("avg_wait").isNull(),
                    F.lit("no operating measurement with a wait")))
    return j.select(
        "park_id", "report_date", "park_name", outcome.alias("outcome"), reason.alias("reason"),
        "total_measurements", "num_rides", "avg_wait", "max_wait", "star_ride", "peak_hour",
        "peak_wait", "best_hour", "best_wait", "pct_operating",
        F.coalesce("top_rides", F.array().cast(TOP_RIDE_TYPE)).alias("top_rides"),
        instant(as_of).alias("completed_at"))


# Caption wording, Spanish then English: title, peak, best, operating share, tier label.
CAPTION_WORDS = {
    "es": ("Informe diario", "Hora punta", "Mejor hora", "Atracciones operativas", "Nivel"),
    "en": ("Daily report", "Peak hour", "Best hour", "Rides operating", "Tier"),
}
CAPTION_LIMIT = 1024
NAME_LIMIT = 32


def _q(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("?"))


def _tier_is(tier: int):
    return lambda r: r["tier"] == tier


def report_captions(reports: DataFrame) -> DataFrame:
    """Spanish and English caption per report, with tier blocks and a length cap.

    Ride names are cut to 32 characters, missing figures show ``?``, tiers
    without rides are left out, and a caption over 1024 characters is cut to
    1021 followed by ``...``.
    """
    def caption(lang: str) -> Column:
        title, peak, best, ops, tier = CAPTION_WORDS[lang]
        blocks = []
        for t in (1, 2, 3):
            picked = F.filter("top_rides", _tier_is(t))
            lines = F.transform(picked, lambda r: F.format_string(
                "%d. %s %.1f min", r["rank"], F.substring(r["ride_name"], 1, NAME_LIMIT),
                r["avg_wait"]))
            blocks.append(F.when(F.size(picked) > 0, F.concat(
                F.lit(f"{tier} {t}\n"), F.array_join(lines, "\n"))))
        text = F.concat_ws(
            "\n\n",
            F.concat(F.lit(f"{title}: "), F.col("park_name"), F.lit(" "),
                     F.col("report_date").cast("string")),
            F.concat(F.lit(f"{peak}: "), _q("peak_hour"), F.lit("h ("), _q("peak_wait"),
                     F.lit(f" min) | {best}: "), _q("best_hour"), F.lit("h ("), _q("best_wait"),
                     F.lit(f" min) | {ops}: "), _q("pct_operating"), F.lit("%")),
            *blocks)
        return F.when(F.length(text) > CAPTION_LIMIT,
                      F.concat(F.substring(text, 1, CAPTION_LIMIT - 3), F.lit("..."))
                      ).otherwise(text)

    slug = F.concat(F.regexp_replace(F.lower("park_name"), r"[^a-z0-9]+", "-"), F.lit("_"),
                    F.col("report_date").cast("string"))
    return reports.select("park_id", "report_date", "park_name", caption("es").alias("caption_es"),
                          caption("en").alias("caption_en"), slug.alias("file_slug"))
