-- with: obs zones clean
SELECT country, rows, mean_wait, median_wait, (SELECT avg(wait_time) FROM clean) AS global_mean
FROM (SELECT country, count(*) AS rows, avg(wait_time) AS mean_wait,
             quantile_cont(wait_time, 0.5) AS median_wait
      FROM clean WHERE country IS NOT NULL GROUP BY country)
WHERE rows > 1000
ORDER BY mean_wait DESC, country
