WITH facts AS (
  SELECT s.park_id, s."date" AS report_date, r.ride_name, r.tier, w.wait_time
  FROM park_schedules s
  JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id
   AND w."timestamp" BETWEEN s.opening_time AND s.closing_time
  WHERE w.status = 'OPERATING' AND w.wait_time IS NOT NULL AND r.tier IS NOT NULL),
g AS (
  SELECT park_id, report_date, tier, ride_name, round(avg(wait_time)::DECIMAL(18, 6), 1)::DOUBLE AS avg_wait
  FROM facts GROUP BY ALL HAVING count(*) >= 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY park_id, report_date, tier
                               ORDER BY avg_wait DESC, ride_name) AS rank,
         max(avg_wait) OVER (PARTITION BY park_id, report_date, tier) AS top
  FROM g)
SELECT park_id, report_date, tier, CAST(rank AS INTEGER) AS rank, ride_name, avg_wait,
       CASE WHEN top <> 0 THEN 100.0 * avg_wait / top END AS pct_of_tier_max
FROM ranked WHERE rank <= 3
