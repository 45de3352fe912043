"""Hand-computed cases for the event, ranking, quality and downtime analyses."""

import datetime as dt

import pytest
from waitlens.operators import patterns as pt
from waitlens.operators import profile as pf
from waitlens.sources.schemas import SCHEMAS

DAY = dt.date(2026, 3, 2)  # a Monday


def flagged(spark, groups):
    """Measurements with event flags from (park, tier, event, day, waits); every group is one day."""
    rows = [(park, "Op " + park, tier, event, event is not None, DAY + dt.timedelta(days=day), w)
            for park, tier, event, day, waits in groups for w in waits]
    return spark.createDataFrame(rows, "park_name string, operator string, tier int, calendar_event string, "
                                       "has_any boolean, utc_date date, wait_time int")


@pytest.fixture(scope="module")
def event_days(spark):
    return flagged(spark, [
        ("A", 1, None, 0, [10, 20]), ("A", 2, None, 1, [30, 40]),  # median without an event: 25
        ("A", 1, "Fair", 2, [30]), ("A", 1, "Fair", 3, [40, 50]), ("A", 2, "Fair", 4, [60]),  # 45
        ("A", 1, "Gala", 5, [90]), ("A", 1, "Gala", 6, [90]),  # two days only
        ("B", None, "Fair", 0, [5]), ("B", None, "Fair", 1, [6]), ("B", None, "Fair", 2, [7]),  # nothing to compare with
        ("C", 3, None, 0, [0, 0, 9]), ("C", 3, "Fair", 1, [8]), ("C", 3, "Fair", 2, [8]), ("C", 3, "Fair", 3, [8])])


def observations(spark, rows):
    """Observations from (ride, park, continent, hour, weekday, status, wait, event), all on one Monday."""
    data = [(i, ride, dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc), weekday, status, wait, event, 1, ride, 1, park,
             "Land", continent) for i, (ride, park, continent, hour, weekday, status, wait, event) in enumerate(rows)]
    return spark.createDataFrame(data, "measurement_id long, ride_id string, timestamp timestamp, weekday string, status string, "
                                       "wait_time int, evento string, park_id long, ride_name string, tier int, "
                                       "park_name string, country string, continent string")


def zones(spark, parks):
    rows = [(str(i), name, str(i), "Europe", "Land", "City", zone, None, "active", []) for i, (name, zone) in enumerate(parks.items())]
    return spark.createDataFrame(rows, SCHEMAS["park_config"])


def test_quality_report(spark):
    copy = ("R", "P", "Europe", 10, "Monday", "OPERATING", 5, None)
    obs = observations(spark, [copy, copy, copy, ("R", "P", "Europe", 11, "monday", "DOWN", None, " \t"),
                               ("R", "P", "Europe", 12, "Monday", "OPERATING", -1, "Fair"),
                               ("R", "Unzoned", "Europe", 12, "Sunday", "OPERATING", 301, "Fair"),
                               ("R", "Unlisted", "Europe", 12, "Monday", "OPERATING", 300, "")])
    config = zones(spark, {"P": "Europe/Madrid", "Unzoned": None})
    assert tuple(pf.quality_report(obs, config).first()) == (7, 2, 1, 1, 1, 2, 5, 2, 2)
    assert tuple(pf.quality_report(obs.limit(0), config).first()) == (0,) * 9


def test_operational_downtime_counts_typical_opening_hours_of_rides(spark):
    def day(ride, park, continent, hours, status, wait=0):
        return [(ride, park, continent, h, "Monday", status, wait, None) for h in hours]
    obs = observations(spark, day("Coaster", "P", "Europe", range(7, 12), "DOWN")  # 8 to 12 in Madrid: one too early
                       + day("Coaster", "P", "Europe", range(12, 16), "OPERATING") + day("Coaster", "P", "Europe", [16], "DOWN", 181)
                       + day("Hall Maze", "P", "Europe", range(10, 16), "DOWN") + day("Shut", "P", "Europe", range(10, 16), "CLOSED")
                       + day("Fine", "P", "Europe", range(10, 16), "OPERATING") + day("Far", "Unzoned", "Europe", range(10, 16), "DOWN")
                       + day("Reef", "S", "Oceania", range(0, 8), "DOWN") + day("Reef", "S", "Oceania", [0, 1, 8], "OPERATING"))
    config = zones(spark, {"P": "Europe/Madrid", "S": "Australia/Brisbane", "Unzoned": None})
    got = [tuple(r) for r in pt.operational_downtime(obs, config, min_total=2).collect()]
    assert got == [("S", "Reef", 11, 8, 72.7), ("P", "Coaster", 8, 4, 50.0)]


def test_collection_summary(spark):
    def at(hour):
        return dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
    facts = spark.createDataFrame([("a", at(8)), ("a", at(9)), ("b", at(7)), ("unknown", at(23))], "ride_id string, timestamp timestamp")
    rides = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 3)], "ride_id string, park_id long")
    parks = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "park_id long, park_name string")
    got = {r.park_id: (r.park_name, r.rows, r.last_saved and r.last_saved.astimezone(dt.timezone.utc).hour, r.active_parks)
           for r in pf.collection_summary(facts, rides, parks).collect()}
    assert got == {1: ("One", 3, 9, None), 2: ("Two", 1, 7, None), 3: ("Three", 0, None, None), None: (None, 4, 9, 2)}
