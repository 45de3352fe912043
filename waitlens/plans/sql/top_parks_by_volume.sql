-- with: obs zones clean
SELECT park_name, count(*) AS rows, avg(wait_time) AS mean_wait,
       quantile_cont(wait_time, 0.5) AS median_wait, max(wait_time) AS max_wait,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM clean GROUP BY park_name ORDER BY rows DESC, park_name LIMIT 10
