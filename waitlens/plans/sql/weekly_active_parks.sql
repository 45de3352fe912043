-- with: obs zones clean
SELECT CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week_start,
       count(DISTINCT park_name) AS parks, count(*) AS rows, avg(wait_time) AS mean_wait
FROM clean GROUP BY ALL
