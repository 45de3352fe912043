-- with: obs zones clean ops cal flags
WITH base AS (
  SELECT park_name, quantile_cont(wait_time, 0.5) AS baseline FROM flags WHERE NOT has_any
  GROUP BY park_name),
ev AS (
  SELECT park_name, calendar_event AS event_name, quantile_cont(wait_time, 0.5) AS median_wait,
         count(DISTINCT utc_date) AS days, count(*) AS rows
  FROM flags WHERE calendar_event IS NOT NULL GROUP BY park_name, calendar_event
  HAVING count(DISTINCT utc_date) >= 3)
SELECT e.park_name, e.event_name, e.median_wait, e.days, e.rows, b.baseline,
       CASE WHEN b.baseline > 0 THEN round_even((e.median_wait / b.baseline - 1) * 100, 1) END AS uplift_pct
FROM ev e LEFT JOIN base b ON e.park_name = b.park_name
ORDER BY uplift_pct DESC NULLS LAST, e.park_name, e.event_name
