-- with: obs zones clean ops cal flags
SELECT tier, has_any AS has_event, local_hour, count(*) AS rows,
       quantile_cont(wait_time, 0.25) AS p25, quantile_cont(wait_time, 0.5) AS median,
       quantile_cont(wait_time, 0.75) AS p75
FROM flags WHERE tier IS NOT NULL GROUP BY ALL
