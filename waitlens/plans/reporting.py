"""Daily park report jobs.

The read-only jobs return DataFrames.  :func:`run_daily_report_job` is the
scheduled job: it enqueues closed park-days, writes one report row per due
park-day (replacing that park-day on a rerun) and records each outcome in an
append-only queue log, whose latest row per park-day is the queue state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.operators import monitoring as mo
from waitlens.operators import reports as rp
from waitlens.operators.frames import join_one_row
from waitlens.session import path_exists, shared_dir
from waitlens.sources.schemas import SCHEMAS
from waitlens.sources.tables import Tables

QUEUE_LOG = "report_queue_log"
REPORTS = "park_reports"
# Day numbers per park in the id space of enqueued park-days (covers dates to 2079).
ID_DAYS = 40000


def _all_days(t: Tables) -> DataFrame:
    return rp.park_days(t.park_schedules)


def _facts(t: Tables, days: DataFrame | None = None) -> DataFrame:
    """Ride-hours of every scheduled park-day (or of ``days``)."""
    return rp.ride_hours(rp.park_day_facts(days if days is not None else _all_days(t),
                                           t.wait_times, t.rides))


def closed_park_days(spark: SparkSession, location: str, as_of=rp.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return rp.closed_park_days(t.park_schedules, t.report_queue, as_of)


def due_reports(spark: SparkSession, location: str, as_of=rp.DEFAULT_AS_OF,
                grace_minutes: int = 30) -> DataFrame:
    t = Tables(spark, location)
    return rp.due_reports(t.report_queue, t.parks, as_of, grace_minutes)


def park_day_stats(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return rp.park_day_stats(_all_days(t), _facts(t))


def report_sufficiency(spark: SparkSession, location: str, min_collections: int = 6) -> DataFrame:
    t = Tables(spark, location)
    stats = rp.with_sufficiency(rp.park_day_stats(_all_days(t), _facts(t)), min_collections)
    return stats.select("park_id", "report_date", "total_measurements", "num_rides", "enough",
                        "skip_reason")


def report_top_rides_by_tier(spark: SparkSession, location: str, n: int = 3,
                             min_count: int = 3) -> DataFrame:
    return rp.top_rides_by_tier(_facts(Tables(spark, location)), n, min_count)


def report_star_ride(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return rp.star_ride(_all_days(t), rp.top_rides_by_tier(_facts(t)))


def star_ride_hourly(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    facts = _facts(t)
    return rp.star_hourly(facts, rp.star_ride(_all_days(t), rp.top_rides_by_tier(facts)))


def daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return rp.daily_kpis(_all_days(t), _facts(t))


def collection_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Per scheduled park-day, the longest stretch of opening hours without a measurement."""
    t = Tables(spark, location)
    days = _all_days(t)
    return mo.collection_gaps(days, rp.park_day_facts(days, t.wait_times, t.rides))


def report_captions(spark: SparkSession, location: str, as_of=rp.DEFAULT_AS_OF) -> DataFrame:
    """Captions for every scheduled park-day of a registered park."""
    t = Tables(spark, location)
    days = _all_days(t).join(t.parks.select("park_id", "park_name"), "park_id")
    return rp.report_captions(rp.daily_reports(days, t.wait_times, t.rides, as_of))


def daily_park_reports(spark: SparkSession, location: str, as_of=rp.DEFAULT_AS_OF,
                       grace_minutes: int = 30) -> DataFrame:
    """One report row per due park-day, as the scheduled job writes it."""
    t = Tables(spark, location)
    days = rp.due_park_days(t.park_schedules, current_queue(spark, location, None),
                            t.parks, as_of, grace_minutes)
    return rp.daily_reports(days, t.wait_times, t.rides, as_of)


# ---------------------------------------------------------------- the scheduled job

def _newest(queue: DataFrame, *order) -> DataFrame:
    """One row per park-day: the first in ``order``, then the one with the highest id."""
    w = Window.partitionBy("park_id", "report_date").orderBy(*order, F.desc("id"))
    return queue.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_queue(spark: SparkSession, location: str, warehouse: str | None) -> DataFrame:
    """Queue state: the stored queue, with the latest logged row for every logged park-day."""
    base = Tables(spark, location).report_queue
    if warehouse is None or not path_exists(spark, os.path.join(warehouse, QUEUE_LOG)):
        return base
    log = spark.read.schema(SCHEMAS["report_queue"]).parquet(os.path.join(warehouse, QUEUE_LOG))
    latest = _newest(log, F.desc_nulls_last("completed_at"))
    return base.join(log.select("park_id", "report_date"), ["park_id", "report_date"],
                     "left_anti").unionByName(latest)


def run_daily_report_job(spark: SparkSession, location: str, warehouse: str,
                         as_of=rp.DEFAULT_AS_OF, grace_minutes: int = 30) -> dict:
    """Enqueue closed park-days, write due reports, log outcomes; returns row counts."""
    t = Tables(spark, location)
    at = rp.instant(as_of)
    queue = current_queue(spark, location, warehouse)
    log_path = os.path.join(warehouse, QUEUE_LOG)
    next_id = queue.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))

    # New ids lie above every stored id and are unique per park-day, so they
    # need neither a global ordering nor a single task to assign them.
    enq = join_one_row(rp.closed_park_days(t.park_schedules, queue, as_of), next_id)
    day_no = F.datediff("report_date", F.lit("1970-01-01").cast("date"))
    enq_rows = enq.select(
        (F.col("m") + 1 + F.col("park_id") * ID_DAYS + day_no).cast("long").alias("id"),
        "park_id", "report_date", "closing_time", F.lit("pending").alias("status"),
        at.alias("triggered_at"), F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("string").alias("error_msg"))
    enqueued = enq_rows.count()
    enq_rows.write.mode("append").parquet(log_path)

    queue = current_queue(spark, location, warehouse)
    days = rp.due_park_days(t.park_schedules, queue, t.parks, as_of, grace_minutes)
    reports = rp.daily_reports(days, t.wait_times, t.rides, as_of).cache()
    written = reports.count()
    out = os.path.join(warehouse, REPORTS)
    if written:
        (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_date", "park_id").parquet(out))
        outcomes = (reports.select("park_id", "report_date", "outcome", "reason")
                    .join(queue.select("id", "park_id", "report_date", "closing_time",
                                       "triggered_at"), ["park_id", "report_date"], "left")
                    .select("id", "park_id", "report_date", "closing_time",
                            F.col("outcome").alias("status"), "triggered_at",
                            at.alias("completed_at"), F.col("reason").alias("error_msg")))
        outcomes.write.mode("append").parquet(log_path)
    reports.unpersist()
    lost = rp.unscheduled_reports(t.park_schedules, _newest(queue), t.parks, as_of, grace_minutes)
    (lost.withColumns({"status": F.lit("skipped"), "completed_at": at,
                       "error_msg": F.lit("the park-day has no schedule")})
     .select("id", "park_id", "report_date", "closing_time", "status", "triggered_at", "completed_at", "error_msg")
     .write.mode("append").parquet(log_path))
    return {"enqueued": enqueued, "reports": written}


def queue_after_reports(spark: SparkSession, location: str, as_of=rp.DEFAULT_AS_OF) -> DataFrame:
    """Run the scheduled job into a new folder and return the queue as it then stands.

    The folder lies in the shared checkpoint location; the given tables stay as they are.
    """
    warehouse = shared_dir(spark, f"waitlens-runs/{uuid.uuid4().hex}")
    written = run_daily_report_job(spark, location, warehouse, as_of)["reports"]
    queue = _newest(current_queue(spark, location, warehouse)).select(
        "park_id", "report_date", "closing_time", "status", "error_msg", "completed_at")
    if not written:
        return queue.withColumn("has_report", F.lit(False))
    reports = (spark.read.parquet(os.path.join(warehouse, REPORTS))
               .select("park_id", "report_date", F.lit(True).alias("reported")))
    return (queue.join(reports, ["park_id", "report_date"], "left")
            .withColumn("has_report", F.coalesce("reported", F.lit(False))).drop("reported"))
