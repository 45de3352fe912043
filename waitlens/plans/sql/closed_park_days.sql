SELECT s.park_id, s."date" AS report_date, s.closing_time
FROM park_schedules s
WHERE s.closing_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM report_queue q WHERE q.park_id = s.park_id AND q.report_date = s."date")
