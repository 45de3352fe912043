"""Park-day statistics emitted from the measurement stream.

Measurements read as a stream are matched to their scheduled park-day
(stream-static joins), folded into a small per-park-day state and emitted
once, when the newest measurement is ``grace`` past the park's closing.  The
watermark trails the newest measurement by a day, so a measurement that lands
late still counts while its park-day is open.  After its report a park-day is
remembered until the watermark passes its closing, so an emitted report never
changes.  Park-days with no measurements never emit here; the batch report
covers them.
"""

from __future__ import annotations

import datetime as _dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from waitlens.functions.rules import OPERATING
from waitlens.operators import reports as rp
from waitlens.sources.tables import Tables, read_stream

# The state function runs in Python workers; shipping this module's functions by
# value lets it run even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = ("closing long, reported boolean, n long, rides array<string>, operating long, op_sum double, "
                "op_n long, max_wait int")
OUTPUT_SCHEMA = ("park_id long, report_date date, total_measurements long, num_rides long, "
                 "operating_count long, avg_wait double, max_wait int")


def _fold(grace_ms: int, delay_ms: int):
    """The state function: reports are due ``grace_ms`` after closing, the watermark trails by ``delay_ms``."""
    def emit(key, state):
        closing, reported, n, rides, operating, op_sum, op_n, max_wait = state.get
        if reported or closing < state.getCurrentWatermarkMs():
            state.remove()  # no more measurements of this park-day can arrive
        else:
            state.update((closing, True, 0, [], 0, 0.0, 0, None))
            state.setTimeoutTimestamp(closing + 1)
        if not reported:
            yield pd.DataFrame({
                "park_id": [key[0]], "report_date": [key[1]], "total_measurements": [n],
                "num_rides": [len(rides)], "operating_count": [operating],
                "avg_wait": [op_sum / op_n if op_n else None], "max_wait": [max_wait]})

    def fold(key, batches, state):
        if state.hasTimedOut:
            yield from emit(key, state)
            return
        closing, reported, n, rides, operating, op_sum, op_n, max_wait = (
            state.get if state.exists else (None, False, 0, [], 0, 0.0, 0, None))
        rides = set(rides)
        for pdf in batches:
            if closing is None and len(pdf):
                closing = _millis(pdf["closing_time"].iloc[0])
            if reported:
                continue
            n += len(pdf)
            rides.update(pdf["ride_id"].tolist())
            ops = pdf[pdf["status"] == OPERATING]
            operating += len(ops)
            waits = ops["wait_time"].dropna()
            op_sum += float(waits.sum())
            op_n += len(waits)
            m = pdf["wait_time"].max()
            if pd.notna(m):
                max_wait = int(m) if max_wait is None else max(max_wait, int(m))
        if closing is None:
            return
        state.update((closing, reported, n, sorted(rides), operating, op_sum, op_n, max_wait))
        due = closing + 1 if reported else closing + grace_ms - delay_ms + 1
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
    return fold


def _millis(value) -> int:
    ts = pd.Timestamp(value)
    if ts.tzinfo is None:
        ts = ts.tz_localize(_dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def park_day_stream(facts_stream: DataFrame, schedules: DataFrame, rides: DataFrame,
                    grace_minutes: int = 30, min_collections: int = 6, delay_hours: int = 24) -> DataFrame:
    """Streaming park-day stats and sufficiency, one row per park-day at closing + grace.

    ``delay_hours`` must cover the longest park-day and the grace period.
    """
    days = rp.park_days(schedules)
    matched = (rp.park_day_facts(days, facts_stream, rides)
               .join(days.select("park_id", "report_date", "closing_time"),
                     ["park_id", "report_date"]))
    stats = (matched.withWatermark("timestamp", f"{delay_hours} hours")
             .select("park_id", "report_date", "timestamp", "ride_id", "status", "wait_time",
                     "closing_time")
             .groupBy("park_id", "report_date")
             .applyInPandasWithState(_fold(grace_minutes * 60_000, delay_hours * 3_600_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                     GroupStateTimeout.EventTimeTimeout))
    return rp.with_sufficiency(stats, min_collections)


def run_park_day_stream(spark: SparkSession, location: str, sink: str, checkpoint: str,
                        source: str | None = None, grace_minutes: int = 30,
                        max_files_per_trigger: int | None = 1):
    """Run the report stream over everything landed so far (``availableNow``) and stop."""
    t = Tables(spark, location)
    facts = read_stream(spark, location, "wait_times", source, max_files_per_trigger)
    out = park_day_stream(facts, t.park_schedules, t.rides, grace_minutes)
    query = (out.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
