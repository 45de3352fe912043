"""Streams run over landed files equal their batch form, also across a restart."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from waitlens.operators import reports as rp
from waitlens.streaming import report_stream as rst
from waitlens.sources.tables import Tables


def land(table_file: str, parts: int, order_key: str | None = None) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files, in ``order_key`` order or shuffled when None."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(table_file)
    t = table.to_pandas()
    t = (t.sort_values(order_key, kind="stable") if order_key
         else t.sample(frac=1.0, random_state=11)).reset_index(drop=True)
    size = -(-len(t) // parts)
    names = []
    for i in range(parts):
        chunk = pa.Table.from_pandas(t.iloc[i * size:(i + 1) * size], schema=table.schema,
                                     preserve_index=False)
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return folder, names


def test_report_stream_matches_batch_stats(spark, tiny):
    folder, files = land(os.path.join(tiny, "wait_times.parquet"), 3, "timestamp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    rst.run_park_day_stream(spark, tiny, sink, ck, source=folder)
    before = rows_of(spark.read.parquet(sink).collect())
    # A measurement landing long after its park-day was reported changes nothing.
    late = pq.read_table(files[0]).slice(0, 1)
    pq.write_table(late, os.path.join(folder, "part-999.parquet"))
    rst.run_park_day_stream(spark, tiny, sink, ck, source=folder)
    assert_same_rows(rows_of(spark.read.parquet(sink).collect()), before)
    streamed = spark.read.parquet(sink)
    cols = ["park_id", "report_date", "total_measurements", "num_rides", "operating_count",
            "avg_wait", "max_wait"]
    t = Tables(spark, tiny)
    days = rp.park_days(t.park_schedules)
    batch = rp.park_day_stats(days, rp.ride_hours(rp.park_day_facts(days, t.wait_times, t.rides)))
    emitted = streamed.select("park_id", "report_date")
    got = rows_of(streamed.select(*cols).collect())
    want = rows_of(batch.join(emitted, ["park_id", "report_date"], "left_semi")
                   .select(*cols).collect())
    assert len(got) > 0
    assert_same_rows(got, want)


def test_late_measurements_of_an_open_park_day_count(spark, tiny):
    """Rows held back for hours, while their park is still open, are part of its report."""
    t = Tables(spark, tiny)
    days = rp.park_days(t.park_schedules)
    facts = rp.park_day_facts(days, t.wait_times, t.rides)
    day = facts.groupBy("park_id", "report_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).where(
        "last - first > interval 6 hours").orderBy(F.desc("n"), "park_id", "report_date").first()
    table = pq.read_table(os.path.join(tiny, "wait_times.parquet"))
    when = table.to_pandas()["timestamp"].dt.tz_localize(None)
    noon = day.first + dt.timedelta(hours=5)
    late = (when >= day.first) & (when < day.first + dt.timedelta(hours=2))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(((when < noon) & ~late, late, when >= noon)):
        pq.write_table(table.filter(pa.array(rows)), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1000 + i, 1000 + i))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rst.run_park_day_stream(spark, tiny, os.path.join(root, "out"), os.path.join(root, "ck"), source=folder)
    found = spark.read.parquet(os.path.join(root, "out")).where(
        (F.col("park_id") == day.park_id) & (F.col("report_date") == F.lit(day.report_date))).collect()
    assert [r.total_measurements for r in found] == [day.n]


def backlog(tiny: str, name: str, parts: int) -> str:
    """The tables of ``tiny`` with one of them as a folder of ``parts`` files."""
    place = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for other in os.listdir(tiny):
        if other != f"{name}.parquet":
            os.symlink(os.path.join(tiny, other), os.path.join(place, other))
    os.symlink(land(os.path.join(tiny, f"{name}.parquet"), parts)[0], os.path.join(place, f"{name}.parquet"))
    return place
