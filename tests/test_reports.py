"""Hand-computed cases for the daily park report."""

import datetime as dt

from pyspark.sql import functions as F

from waitlens.operators import reports as rp

UTC = dt.timezone.utc
DAY = dt.date(2026, 1, 10)


def day_frame(spark, opening=(9, 0), closing=(20, 0), park_id=1):
    o = dt.datetime(2026, 1, 10, *opening, tzinfo=UTC)
    c = dt.datetime(2026, 1, 10, *closing, tzinfo=UTC)
    return spark.createDataFrame([(park_id, DAY, o, c, "Alpha")],
                                 "park_id long, report_date date, opening_time timestamp, "
                                 "closing_time timestamp, park_name string")


def facts_frame(spark, rows):
    """Fact rows from (ride_id, ride_name, tier, hour, minute, status, wait) tuples."""
    data = [(i + 1, rid, dt.datetime(2026, 1, 10, h, m, tzinfo=UTC), "Saturday", s, w, "")
            for i, (rid, _n, _t, h, m, s, w) in enumerate(rows)]
    wt = spark.createDataFrame(data, "measurement_id long, ride_id string, timestamp timestamp, "
                                     "weekday string, status string, wait_time int, evento string")
    rides = spark.createDataFrame(sorted({(rid, 1, n, t, True) for rid, n, t, *_ in rows}),
                                  "ride_id string, park_id long, ride_name string, tier int, "
                                  "is_active boolean")
    return wt, rides


def test_facts_inclusive_at_both_ends_and_across_midnight(spark):
    days = day_frame(spark, (20, 0), (23, 30))
    wt, rides = facts_frame(spark, [("a", "A", 1, 20, 0, "OPERATING", 5),
                                    ("a", "A", 1, 23, 30, "OPERATING", 5),
                                    ("a", "A", 1, 23, 31, "OPERATING", 5)])
    assert rp.park_day_facts(days, wt, rides).count() == 2
    late = spark.createDataFrame(
        [(1, DAY, dt.datetime(2026, 1, 10, 20, tzinfo=UTC), dt.datetime(2026, 1, 11, 1, tzinfo=UTC))],
        "park_id long, report_date date, opening_time timestamp, closing_time timestamp")
    wt2 = wt.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 2 HOURS"))
    assert rp.park_day_facts(late, wt2, rides).count() == 1


def test_due_at_closing_plus_grace(spark):
    q = spark.createDataFrame(
        [(1, 1, DAY, dt.datetime(2026, 1, 10, 20, 0, tzinfo=UTC), "pending", None, None, None)],
        "id long, park_id long, report_date date, closing_time timestamp, status string, "
        "triggered_at timestamp, completed_at timestamp, error_msg string")
    parks = spark.createDataFrame([(1, "Alpha", "Spain", "Europe")],
                                  "park_id long, park_name string, country string, continent string")
    assert rp.due_reports(q, parks, "2026-01-10 20:30:00").count() == 1
    assert rp.due_reports(q, parks, "2026-01-10 20:29:59").count() == 0


def test_sufficiency_is_pooled(spark):
    stats = spark.createDataFrame([(12, 2), (11, 2), (0, 0)],
                                  "total_measurements long, num_rides long")
    got = [r.enough for r in rp.with_sufficiency(stats).collect()]
    assert got == [True, False, False]


def test_top_rides_round_half_up(spark):
    days = day_frame(spark)
    wt, rides = facts_frame(spark, [("a", "A", 1, 10, m, "OPERATING", w)
                                    for m, w in zip(range(4), (12, 12, 12, 13))])
    top = rp.top_rides_by_tier(rp.ride_hours(rp.park_day_facts(days, wt, rides))).first()
    assert (top.avg_wait, top.rank, top.pct_of_tier_max) == (12.3, 1, 100.0)


def test_kpi_share_of_rides_operating(spark):
    days = day_frame(spark)
    rows = [("a", "A", 1, 10, 0, "OPERATING", 30), ("b", "B", 1, 10, 1, "DOWN", None),
            ("c", "C", 2, 10, 2, "CLOSED", None), ("d", "D", 2, 10, 3, "CLOSED", None),
            ("a", "A", 1, 11, 0, "OPERATING", 20), ("b", "B", 1, 11, 1, "OPERATING", 40),
            ("c", "C", 2, 11, 2, "OPERATING", 60)]
    wt, rides = facts_frame(spark, rows)
    k = rp.daily_kpis(days, rp.ride_hours(rp.park_day_facts(days, wt, rides))).first()
    assert k.pct_operating == 75
    assert (k.peak_hour, k.peak_wait, k.best_hour, k.best_wait) == (11, 40, 10, 30)


def test_closed_all_day_is_an_error(spark):
    days = day_frame(spark)
    wt, rides = facts_frame(spark, [("a", "A", 1, 10, m, "CLOSED", None) for m in range(12)])
    r = rp.daily_reports(days, wt, rides, "2026-01-11 00:00:00").first()
    assert r.outcome == "error" and r.reason
    assert r.star_ride == "—"


def test_star_ride_prefers_tier_one_and_never_tier_three(spark):
    days = day_frame(spark)
    rows = ([("a", "Big", 1, 10, m, "OPERATING", 30) for m in range(3)]
            + [("b", "Mid", 2, 10, m, "OPERATING", 60) for m in range(3)]
            + [("c", "Kid", 3, 10, m, "OPERATING", 90) for m in range(3)])
    wt, rides = facts_frame(spark, rows)
    top = rp.top_rides_by_tier(rp.ride_hours(rp.park_day_facts(days, wt, rides)))
    assert rp.star_ride(days, top).first().star_ride == "Big"
    top2 = top.where(F.col("tier") == 3)
    assert rp.star_ride(days, top2).first().star_ride == "—"


def test_caption_cap_and_truncated_names(spark):
    days = day_frame(spark)
    long_name = "An Extraordinarily Long Ride Name That Keeps Going"
    rows = [("a", long_name, 1, 10, m, "OPERATING", 30) for m in range(3)]
    wt, rides = facts_frame(spark, rows)
    reports = rp.daily_reports(days, wt, rides, "2026-01-11 00:00:00")
    cap = rp.report_captions(reports).first()
    assert long_name[:32] in cap.caption_en and long_name not in cap.caption_en
    assert len(cap.caption_es) <= 1024 and cap.file_slug == "alpha_2026-01-10"
