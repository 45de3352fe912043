-- with: obs zones clean ops
SELECT operator, park_name, rows, median_wait
FROM (SELECT operator, park_name, count(*) AS rows, quantile_cont(wait_time, 0.5) AS median_wait,
             count(*) OVER (PARTITION BY operator) AS n_parks
      FROM ops GROUP BY operator, park_name)
WHERE n_parks >= 2
