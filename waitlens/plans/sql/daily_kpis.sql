WITH facts AS (
  SELECT s.park_id, s."date" AS report_date, w.ride_id, w.status, w.wait_time, hour(w."timestamp") AS h
  FROM park_schedules s
  JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id
   AND w."timestamp" BETWEEN s.opening_time AND s.closing_time),
hourly AS (
  SELECT park_id, report_date, h,
         round(avg(wait_time) FILTER (WHERE status = 'OPERATING'), 1) AS m,
         count(DISTINCT ride_id) AS t,
         count(DISTINCT ride_id) FILTER (WHERE status = 'OPERATING') AS o
  FROM facts GROUP BY ALL),
k AS (
  SELECT park_id, report_date,
         arg_max(h, (m, -h)) FILTER (WHERE m IS NOT NULL) AS peak_hour,
         max(m) AS peak_m,
         arg_min(h, (m, h)) FILTER (WHERE m IS NOT NULL) AS best_hour,
         min(m) AS best_m, max(o) AS mo, max(t) AS mt
  FROM hourly GROUP BY park_id, report_date)
SELECT s.park_id, s."date" AS report_date, CAST(k.peak_hour AS INTEGER) AS peak_hour,
       CAST(round_even(k.peak_m, 0) AS INTEGER) AS peak_wait, CAST(k.best_hour AS INTEGER) AS best_hour,
       CAST(round_even(k.best_m, 0) AS INTEGER) AS best_wait,
       CAST(round_even(100.0 * k.mo / k.mt, 0) AS INTEGER) AS pct_operating
FROM park_schedules s LEFT JOIN k ON k.park_id = s.park_id AND k.report_date = s."date"
