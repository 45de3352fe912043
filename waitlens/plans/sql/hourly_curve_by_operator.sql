-- with: obs zones clean ops
SELECT operator, local_hour, count(*) AS rows, quantile_cont(wait_time, 0.25) AS p25,
       quantile_cont(wait_time, 0.5) AS median, quantile_cont(wait_time, 0.75) AS p75
FROM ops GROUP BY operator, local_hour
