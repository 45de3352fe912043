-- with: obs zones clean
WITH used AS (
  SELECT *, isodow(CAST("timestamp" AS DATE)) - 1 AS weekday_num
  FROM clean WHERE status = 'OPERATING' AND tier IS NOT NULL),
scale AS (SELECT park_name, quantile_cont(wait_time, 0.95) AS scale_max FROM used GROUP BY park_name)
SELECT u.park_name, tier, weekday_num, local_hour, count(*) AS rows,
       quantile_cont(wait_time, 0.5) AS median_wait, any_value(scale_max) AS scale_max
FROM used u JOIN scale s ON s.park_name = u.park_name GROUP BY ALL
