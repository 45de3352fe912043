SELECT q.id, q.park_id, p.park_name, q.report_date, q.closing_time
FROM report_queue q JOIN parks p ON q.park_id = p.park_id
WHERE q.status = 'pending' AND q.closing_time + INTERVAL 30 MINUTE <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
ORDER BY q.closing_time, q.id
