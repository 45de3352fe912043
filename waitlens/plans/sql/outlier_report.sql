-- with: obs
SELECT park_name, outliers, 100.0 * outliers / n AS pct, mean_outlier, max_outlier
FROM (SELECT park_name, count(*) AS n, count(*) FILTER (WHERE wait_time > 300) AS outliers,
             avg(wait_time) FILTER (WHERE wait_time > 300) AS mean_outlier,
             max(wait_time) FILTER (WHERE wait_time > 300) AS max_outlier
      FROM obs WHERE wait_time IS NOT NULL GROUP BY park_name)
WHERE outliers > 0
ORDER BY outliers DESC, park_name
LIMIT 10
