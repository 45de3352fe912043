-- with: obs zones clean ops
SELECT operator, local_hour, median_wait
FROM (SELECT operator, local_hour, median_wait,
             row_number() OVER (PARTITION BY operator ORDER BY median_wait DESC, local_hour) AS rn
      FROM (SELECT operator, local_hour, quantile_cont(wait_time, 0.5) AS median_wait
            FROM ops GROUP BY operator, local_hour))
WHERE rn = 1
