-- with: obs zones clean
SELECT tier, isodow(CAST("timestamp" AS DATE)) - 1 AS weekday_num, local_hour, count(*) AS rows,
       quantile_cont(wait_time, 0.5) AS median_wait
FROM clean WHERE tier IS NOT NULL GROUP BY ALL
