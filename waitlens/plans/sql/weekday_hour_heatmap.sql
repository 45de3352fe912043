-- with: obs zones clean
SELECT g.weekday_num, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.weekday_num + 1] AS weekday_name,
       g.hour, coalesce(c.rows, 0) AS rows, c.mean_wait
FROM (SELECT d AS weekday_num, h AS hour FROM range(7) t(d), range(24) u(h)) g
LEFT JOIN (SELECT isodow(CAST("timestamp" AS DATE)) - 1 AS weekday_num, hour("timestamp") AS hour,
                  count(*) AS rows, avg(wait_time) AS mean_wait
           FROM clean GROUP BY ALL) c
  ON g.weekday_num = c.weekday_num AND g.hour = c.hour
