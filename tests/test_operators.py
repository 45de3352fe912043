"""Hand-computed cases for the filters, joins, profiles and patterns."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.functions.rounding import round_half_even, round_half_up
from waitlens.operators import clean as cl
from waitlens.operators import patterns as pt
from waitlens.operators import profile as pf
from waitlens.sources import config as cfg
from waitlens.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def obs_rows(spark, rows):
    """Observation rows from (wait, status, ride_name, park_name, ts) tuples."""
    data = []
    for i, (w, status, ride, park, ts) in enumerate(rows):
        data.append((i + 1, f"r-{ride}", ts, "Monday", status, w, "", 1, ride, 1, park,
                     "Spain", "Europe"))
    schema = ("measurement_id long, ride_id string, timestamp timestamp, weekday string, "
              "status string, wait_time int, evento string, park_id long, ride_name string, "
              "tier int, park_name string, country string, continent string")
    return spark.createDataFrame(data, schema)


def config_rows(spark, parks):
    """Park configuration rows from (name, timezone, operator, eventos) tuples."""
    rows = [("s" + str(i), n, "e" + str(i), "Europe", "Spain", "City", tz, op, "active", evs)
            for i, (n, tz, op, evs) in enumerate(parks)]
    return spark.createDataFrame(rows, SCHEMAS["park_config"])


def test_rounding_matches_python(spark):
    values = [12.25, 0.15, 2.675, -0.25, 1.05, 33.33333, 0.35, 100.0, 12.35]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_half_even("x", 1).alias("a"), round_half_even("x", 2).alias("b"),
                    round_half_up("x", 1).alias("c")).collect()
    for v, r in zip(values, got):
        assert r.a == round(v, 1)
        assert r.b == round(v, 2)
    assert got[0].c == 12.3


def test_bound_waits(spark):
    waits = [-1, 0, 1, 120, 121, 180, 181, 300, 301]
    df = obs_rows(spark, [(w, "OPERATING", "A", "P", dt.datetime(2026, 1, 1, tzinfo=UTC))
                          for w in waits])
    assert cl.bound_waits(df, high=180).count() == 6
    assert cl.bound_waits(df, high=300).count() == 8
    assert cl.bound_waits(df, low=1, high=120).count() == 2


def test_local_hour_uses_zone_and_dst(spark):
    ts = dt.datetime(2026, 1, 15, 2, 0, tzinfo=UTC)
    df = obs_rows(spark, [(5, "OPERATING", "A", p, ts) for p in ("Syd", "Bne", "La", "Nowhere")])
    conf = config_rows(spark, [("Syd", "Australia/Sydney", None, None),
                               ("Bne", "Australia/Brisbane", None, None),
                               ("La", "America/Los_Angeles", None, None)])
    got = {r.park_name: r.local_hour for r in cl.with_local_hour(df, conf).collect()}
    assert got == {"Syd": 13, "Bne": 12, "La": 18, "Nowhere": None}


def test_dedup_keeps_smallest_id(spark):
    ts = dt.datetime(2026, 1, 15, 10, 0, tzinfo=UTC)
    df = obs_rows(spark, [(5, "OPERATING", "A", "P", ts)] * 3 + [(6, "OPERATING", "A", "P", ts)])
    conf = config_rows(spark, [("P", "Europe/Madrid", None, None)])
    out = cl.clean_observations(df, conf).orderBy("wait_time").collect()
    assert [(r.measurement_id, r.wait_time) for r in out] == [(1, 5), (4, 6)]
    rep = cl.cleaning_report(df, conf).first()
    assert (rep.removed_by_duplicates, rep.rows_out) == (2, 2)


def test_copies_removed_before_or_after_the_joins(spark):
    ts = dt.datetime(2026, 1, 15, 10, 0, tzinfo=UTC)
    # Made up for the test: copies, a ride under two parks, repeated dimension rows, NULLs.
    facts = spark.createDataFrame(
        [(i, r, ts, "Thu", s, w, None) for i, (r, s, w) in enumerate(
            [("a", "OPERATING", 5), ("a", "OPERATING", 5), ("a", None, 5), ("a", None, 5),
             ("b", "OPERATING", 7), ("b", "OPERATING", 301), ("b", "OPERATING", None), ("x", "OPERATING", 1)])],
        "measurement_id long, ride_id string, timestamp timestamp, weekday string, status string, "
        "wait_time int, evento string")
    rides = spark.createDataFrame([("a", 1, "A", 1), ("a", 1, "A", 1), ("a", 2, "A", None), ("b", 3, "B", 2)],
                                  "ride_id string, park_id long, ride_name string, tier int")
    parks = spark.createDataFrame([(1, "P", "ES", "Europe"), (2, "Q", "ES", "Europe"), (2, "Q", "ES", "Europe"),
                                   (3, "P", "ES", "Europe")],
                                  "park_id long, park_name string, country string, continent string")
    conf = config_rows(spark, [("P", "Europe/Madrid", None, None), ("Q", "Europe/Madrid", None, None)])
    after = cl.clean_observations(cl.observations(facts, rides, parks), conf)
    before = cl.clean_measurements(facts, rides, parks, conf)
    assert before.schema.names == after.schema.names
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))
    assert before.count() == 5


# Config of the event tests: on 2024-01-11 both events match and the first wins;
# the third range ends before it starts.
EVENTS = [("Lights", "2024-01-05", "2024-01-12"), ("Food Fair", "2024-01-10", "2024-01-16"),
          ("Typo", "2024-01-28", "2024-01-20"), ("Bad", "2024-1-2", "2024-01-03")]


def test_event_calendar_and_first_event(spark):
    conf = config_rows(spark, [("Alpha Park", "Europe/Madrid", "Acme", EVENTS)])
    calendar = cfg.event_calendar(conf)
    assert calendar.count() == 15
    first = cfg.first_event_per_day(calendar)
    assert first.count() == 12
    day = first.where(F.col("date") == dt.date(2024, 1, 11)).first()
    assert day.calendar_event == "Lights"
    listed = cfg.park_event_list(conf).orderBy("position").collect()
    assert [r.position for r in listed] == [0, 1, 2, 3]
    assert listed[3].starts is None
    assert cfg.load_park_config(conf).first().n_events == 4


def test_describe_moments(spark):
    df = obs_rows(spark, [(w, "OPERATING", "A", "P", dt.datetime(2026, 1, 1, tzinfo=UTC))
                          for w in (1, 2, 2, 5, 10, 40)])
    r = pf.describe_waits(df).first()
    assert r.p75 == pytest.approx(8.75)
    assert r.skewness == pytest.approx(2.206535, abs=1e-6)
    assert r.kurtosis == pytest.approx(4.982200, abs=1e-6)
    assert r.std == pytest.approx(np.std([1, 2, 2, 5, 10, 40], ddof=1))


def test_weekend_uplift(spark):
    mon, tue, sat = (dt.datetime(2026, 1, d, 12, tzinfo=UTC) for d in (12, 13, 17))
    rows = [(10, "OPERATING", "A", "P", mon), (20, "OPERATING", "A", "P", tue),
            (30, "OPERATING", "A", "P", sat),
            (0, "OPERATING", "A", "Q", mon), (10, "OPERATING", "A", "Q", sat)]
    df = obs_rows(spark, rows).withColumn("operator", F.lit("Acme"))
    got = {r.park_name: r.uplift_pct for r in pt.weekend_uplift(df).collect()}
    assert got == {"P": 100.0, "Q": None}


def test_downtime_share(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    statuses = ["DOWN", "CLOSED", "REFURBISHMENT"] + ["OPERATING"] * 5
    df = obs_rows(spark, [(0, s, "A", "P", ts) for s in statuses])
    r = pt.downtime(df, min_total=0).first()
    assert (r.total, r.incidents, r.pct) == (8, 2, 25.0)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    waits = rng.integers(-1, 200, 500).tolist()
    df = obs_rows(spark, [(int(w), "OPERATING", "A", "P", dt.datetime(2026, 1, 1, tzinfo=UTC))
                          for w in waits])
    got = [r.rows for r in pf.wait_histogram(df, 60).orderBy("bin").collect()]
    want, _ = np.histogram(waits, bins=60, range=(min(waits), max(waits)))
    assert got == want.tolist()


def test_density_matches_brute_force(spark):
    waits = [1, 2, 2, 5, 10, 40, 7, 7, 3]
    df = obs_rows(spark, [(w, "OPERATING", "A", "P", dt.datetime(2026, 1, 1, tzinfo=UTC))
                          for w in waits]).withColumn("operator", F.lit("Acme"))
    got = pf.wait_density(df, "operator", 100).orderBy("point").collect()
    v = np.array(waits, float)
    h = v.std(ddof=1) * len(v) ** -0.2
    xs = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
    dens = [np.exp(-(x - v) ** 2 / (2 * h * h)).sum() / (len(v) * h * np.sqrt(2 * np.pi))
            for x in xs]
    assert len(got) == 100
    for r, x, d in zip(got, xs, dens):
        assert r.x == pytest.approx(x)
        assert r.density == pytest.approx(d)


def test_box_stats_whiskers(spark):
    waits = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = obs_rows(spark, [(w, "OPERATING", "A", "P", dt.datetime(2026, 1, 1, tzinfo=UTC))
                          for w in waits]).withColumn("operator", F.lit("Acme"))
    r = pf.box_stats(df).first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1, 8, 1)



def test_operator_groups_count_their_parks(spark):
    from waitlens.operators.joins import park_operator_groups
    parks = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "park_id long, park_name string")
    config = spark.createDataFrame([("A", "Acme"), ("B", "Acme")], "name string, operator string")
    got = {tuple(r) for r in park_operator_groups(parks, config).collect()}
    assert got == {(1, "A", "Acme", 2), (2, "B", "Acme", 2), (3, "C", "Independent", 1)}


def test_tier_sheet_overrides_and_trim(spark):
    from waitlens.operators.joins import attach_tiers, load_tiers
    sheet = spark.createDataFrame(
        [(" Alpha ", "Twister", 3.0, 10, 3), ("Alpha", "Comet ", 1.0, 5, 1),
         ("Alpha", "Comet", 1.0, 5, 2)], SCHEMAS["tier_sheet"])
    fixes = spark.createDataFrame([("Twister", 2)], "ride_name string, tier int")
    tiers = {(r.park_name, r.ride_name): r.sheet_tier for r in load_tiers(sheet, fixes).collect()}
    assert tiers == {("Alpha", "Twister"): 2, ("Alpha", "Comet"): 1}
    df = obs_rows(spark, [(5, "OPERATING", "Comet", "Alpha ", dt.datetime(2026, 1, 1, tzinfo=UTC)),
                          (5, "OPERATING", "Other", "Alpha", dt.datetime(2026, 1, 1, tzinfo=UTC))])
    assert attach_tiers(df, load_tiers(sheet), require=True).count() == 1
