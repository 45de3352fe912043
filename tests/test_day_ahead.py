"""Day-ahead forecasts know nothing of the day they are for, and replace those of an earlier run."""

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from waitlens.operators.profile import wait_histogram

DAY = dt.date(2026, 3, 2)


class LastWait:
    """Stands in for a fitted model: it predicts the newest wait, plus the hour as a fraction."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("lag_1") + F.col("hour") / 10 + F.col("park_encoded"))


def at(hour, minute=0, day=DAY):
    return dt.datetime.combine(day, dt.time(hour, minute), dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up tables: one ride under two parks that open at different hours, and a new ride."""
    facts, start = [], at(0, day=DAY - dt.timedelta(days=2))
    for i in range(2 * 24 * 6 + 24 * 6):
        when = start + dt.timedelta(minutes=10 * i)
        facts.append((i, "r1", when, "Monday", "OPERATING", i % 50, ""))
    facts += [(5000 + i, "new", at(8, i), "Monday", "OPERATING", 7, None) for i in range(5)]
    facts.append((9000, "r1", at(12, 5), "Monday", "DOWN", 99, ""))
    return SimpleNamespace(
        wait_times=spark.createDataFrame(facts, "measurement_id long, ride_id string, timestamp timestamp, "
                                                "weekday string, status string, wait_time int, evento string"),
        rides=spark.createDataFrame([("r1", 1, "One", 1), ("r1", 2, "One", None), ("new", 1, "New", 2)],
                                    "ride_id string, park_id long, ride_name string, tier int"),
        parks=spark.createDataFrame([(1, "A", "X", "E"), (2, "B", None, "E")],
                                    "park_id long, park_name string, country string, continent string"),
        park_schedules=spark.createDataFrame(
            [(1, DAY, at(9, 30), at(13)), (2, DAY, at(11), at(12, 30)), (3, DAY, at(9), at(12)),
             (1, DAY + dt.timedelta(days=1), at(9), at(12))],
            "park_id long, date date, opening_time timestamp, closing_time timestamp"),
        holidays=spark.createDataFrame([], "date date, country string, holiday_id long, holiday_name string"))


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([("A", 0), ("B", 1)], "park_name string, park_encoded int")


def test_equal_waits_fall_into_the_first_bin(spark):
    rows = wait_histogram(spark.createDataFrame([(20,)] * 3, "wait_time int"), bins=4).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.rows) for r in rows] == [(0, 20, 20, 3), (1, 20, 20, 0), (2, 20, 20, 0), (3, 20, 20, 0)]
