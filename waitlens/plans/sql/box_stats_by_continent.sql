-- with: obs zones clean
WITH q AS (
  SELECT continent, count(*) AS rows, quantile_cont(wait_time, 0.25) AS q1,
         quantile_cont(wait_time, 0.5) AS median, quantile_cont(wait_time, 0.75) AS q3
  FROM clean GROUP BY continent)
SELECT q.continent, q.rows, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(o.wait_time) FILTER (WHERE o.wait_time >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(o.wait_time) FILTER (WHERE o.wait_time <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE o.wait_time < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR o.wait_time > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM clean o JOIN q ON o.continent = q.continent
GROUP BY q.continent, q.rows, q.q1, q.median, q.q3
ORDER BY q.median, q.continent
