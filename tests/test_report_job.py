"""The scheduled report job: enqueue, report, record outcomes, and rerun safely."""

import os
import tempfile

from pyspark.sql import functions as F

from waitlens.plans import reporting
from waitlens.sources.tables import Tables


def test_report_job_records_outcomes_and_reruns_cleanly(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = reporting.daily_park_reports(spark, sf001).count()
    first = reporting.run_daily_report_job(spark, sf001, warehouse)
    assert first["reports"] == expected > 0
    reports = spark.read.parquet(os.path.join(warehouse, reporting.REPORTS))
    outcomes = {r.outcome for r in reports.select("outcome").distinct().collect()}
    assert outcomes <= {"done", "skipped", "error"} and "done" in outcomes
    assert reports.where((F.col("outcome") != "done") & F.col("reason").isNull()).count() == 0
    queue = reporting.current_queue(spark, sf001, warehouse)
    joined = reports.join(queue, ["park_id", "report_date"])
    assert joined.where(F.col("status") != F.col("outcome")).count() == 0
    assert joined.count() == reports.count()
    second = reporting.run_daily_report_job(spark, sf001, warehouse)
    assert second == {"enqueued": 0, "reports": 0}
    assert spark.read.parquet(os.path.join(warehouse, reporting.REPORTS)).count() == reports.count()


def test_reports_read_the_facts_once(spark, tiny):
    plan = reporting.daily_park_reports(spark, tiny)._jdf.queryExecution().toString()
    assert "wait_times.parquet" not in plan and "park_schedules.parquet" in plan


def test_queue_after_the_run(spark, odd):
    """Every queued or closed park-day once; processed ones carry their outcome, others stay."""
    before = Tables(spark, odd).report_queue.toPandas().sort_values("id").groupby(["park_id", "report_date"]).last()
    reports = {(r.park_id, r.report_date): r for r in reporting.daily_park_reports(spark, odd).collect()}
    closed = {(r.park_id, r.report_date) for r in reporting.closed_park_days(spark, odd).collect()}
    after = {(r.park_id, r.report_date): r for r in reporting.queue_after_reports(spark, odd).collect()}
    assert reporting.queue_after_reports(spark, odd).count() == len(after)
    assert set(after) == set(before.index) | closed
    assert {k for k, r in after.items() if r.has_report} == set(reports)
    for key, row in after.items():
        if row.has_report:
            assert (row.status, row.error_msg) == (reports[key].outcome, reports[key].reason)
        elif key in before.index and before.loc[key].status != "pending":
            assert row.status == before.loc[key].status
        else:
            assert row.status == "pending" or (row.status == "skipped" and row.error_msg)
