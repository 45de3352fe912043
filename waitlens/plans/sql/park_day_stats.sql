WITH facts AS (
  SELECT s.park_id, s."date" AS report_date, w.ride_id, w.status, w.wait_time
  FROM park_schedules s
  JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id
   AND w."timestamp" BETWEEN s.opening_time AND s.closing_time)
SELECT s.park_id, s."date" AS report_date, coalesce(a.n, 0) AS total_measurements,
       coalesce(a.rides, 0) AS num_rides, coalesce(a.ops, 0) AS operating_count,
       a.avg_wait, a.max_wait, s.opening_time
FROM park_schedules s
LEFT JOIN (SELECT park_id, report_date, count(*) AS n, count(DISTINCT ride_id) AS rides,
                  count(*) FILTER (WHERE status = 'OPERATING') AS ops,
                  avg(wait_time) FILTER (WHERE status = 'OPERATING') AS avg_wait,
                  max(wait_time) AS max_wait
           FROM facts GROUP BY park_id, report_date) a
  ON a.park_id = s.park_id AND a.report_date = s."date"
