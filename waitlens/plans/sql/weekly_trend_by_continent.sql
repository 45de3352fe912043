-- with: obs zones clean
SELECT continent, CAST(date_trunc('week', CAST("timestamp" AS DATE)) AS DATE) AS week_start,
       count(*) AS rows, avg(wait_time) AS mean_wait, quantile_cont(wait_time, 0.5) AS median_wait
FROM clean GROUP BY ALL
