"""Outages, collection gaps and the recent window on small tables made up for the tests."""

import datetime as dt

import pytest

from waitlens.operators import monitoring as mo
from waitlens.operators.clean import filter_observations
from waitlens.plans import analysis


def at(day, hour, minute=0):
    return dt.datetime(2026, 4, day, hour, minute)


def polls(spark, rows):
    return spark.createDataFrame([(i, "r", when, status) for i, (when, status) in enumerate(rows)],
                                 "measurement_id long, ride_id string, timestamp timestamp, status string")


def rides(spark, parks=(1,)):
    return spark.createDataFrame([(p, "r", "Ride") for p in parks], "park_id long, ride_id string, ride_name string")


def test_outage_runs_over_midnight_and_any_other_status_ends_it(spark):
    rows = [(at(1, 22), "OPERATING"), (at(1, 23), "DOWN"), (at(2, 0, 30), "DOWN"), (at(2, 1), "CLOSED"),
            (at(2, 2), "DOWN"), (at(4, 2), "DOWN")]
    out = mo.ride_outages(polls(spark, rows[::-1] + rows), rides(spark)).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.polls_down, r.minutes) for r in out] == [
        (at(1, 23), at(2, 1), 2, 120.0), (at(2, 2), None, 2, None)]


def test_the_last_stored_copy_of_a_measurement_counts(spark):
    corrected = polls(spark, [(at(1, 10), "DOWN"), (at(1, 10), "OPERATING"), (at(1, 11), "DOWN")])
    out = mo.ride_outages(corrected, rides(spark, (1, 2))).collect()
    assert sorted((r.park_id, r.started_at) for r in out) == [(1, at(1, 11)), (2, at(1, 11))]


@pytest.mark.parametrize("measured, expected", [
    ([(10, 15), (11, 30), (11, 30)], (2, 75.0, at(1, 10, 15))),
    ([], (0, 120.0, at(1, 10))),
    ([(11, 0)], (1, 60.0, at(1, 10))),
    ([(10, 0), (12, 0)], (2, 120.0, at(1, 10))),
])
def test_longest_gap(spark, measured, expected):
    days = spark.createDataFrame([(1, dt.date(2026, 4, 1), at(1, 10), at(1, 12))],
                                 "park_id long, report_date date, opening_time timestamp, closing_time timestamp")
    facts = spark.createDataFrame([(1, dt.date(2026, 4, 1), at(1, *m)) for m in measured],
                                  "park_id long, report_date date, timestamp timestamp")
    (row,) = mo.collection_gaps(days, facts).collect()
    assert (row.poll_times, row.longest_gap_minutes, row.gap_start) == expected


def test_a_day_that_closes_before_it_opens_has_no_gap(spark):
    days = spark.createDataFrame([(1, dt.date(2026, 4, 1), at(1, 12), at(1, 10))],
                                 "park_id long, report_date date, opening_time timestamp, closing_time timestamp")
    facts = spark.createDataFrame([], "park_id long, report_date date, timestamp timestamp")
    (row,) = mo.collection_gaps(days, facts).collect()
    assert (row.poll_times, row.longest_gap_minutes, row.gap_start) == (0, None, None)


def test_window_leaves_out_its_first_instant_and_keeps_later_rows(spark):
    rows = [(at(1, 0), 5, "DOWN"), (at(1, 0, 1), 5, "DOWN"), (at(9, 0), 5, "OPERATING"), (at(2, 0), None, "OPERATING")]
    obs = spark.createDataFrame(rows, "timestamp timestamp, wait_time int, status string")
    assert filter_observations(obs, "2026-04-03 00:00:00", 2).count() == 2
    assert filter_observations(obs, "2026-04-03 00:00:00", 2, operating_only=True).count() == 1


def test_analyses_take_the_window(spark, tiny):
    recent = analysis.recent_observations(spark, tiny, days=20, operating_only=True)
    clean = analysis.clean_observations(spark, tiny, days=20, operating_only=True, high=10**6)
    assert 0 < clean.count() <= recent.count() < analysis.recent_observations(spark, tiny).count()
    assert {r.status for r in clean.select("status").distinct().collect()} == {"OPERATING"}


def test_one_park_as_among_all(spark, tiny):
    every = analysis.park_drilldown(spark, tiny)
    name = every.first().park_name
    alone = analysis.park_drilldown(spark, tiny, name)
    assert sorted(alone.collect()) == sorted(every.where(every.park_name == name).collect())
    assert analysis.park_views(spark, tiny, name)["heatmap"].count() == alone.count()
    with pytest.raises(ValueError, match="there are: "):
        analysis.park_views(spark, tiny, "no such park")
