-- with: obs zones clean ops
SELECT operator, park_name, median_wait
FROM (SELECT operator, park_name, median_wait,
             row_number() OVER (PARTITION BY operator ORDER BY median_wait DESC, park_name) AS rn
      FROM (SELECT operator, park_name, quantile_cont(wait_time, 0.5) AS median_wait
            FROM ops GROUP BY operator, park_name))
WHERE rn = 1
