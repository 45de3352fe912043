-- with: obs zones clean ops cal flags
WITH g AS (
  SELECT has_any AS has_event, count(*) AS rows, avg(wait_time) AS m,
         quantile_cont(wait_time, 0.5) AS med, quantile_cont(wait_time, 0.75) AS q75,
         quantile_cont(wait_time, 0.95) AS q95
  FROM flags GROUP BY has_any),
u AS (
  SELECT CASE WHEN (SELECT med FROM g WHERE NOT has_event) > 0
              AND (SELECT count(*) FROM g WHERE has_event) > 0
              THEN ((SELECT med FROM g WHERE has_event) / (SELECT med FROM g WHERE NOT has_event) - 1) * 100
         END AS uplift_pct)
SELECT has_event, rows, round_even(m, 1) AS mean, round_even(med, 1) AS median,
       round_even(q75, 1) AS p75, round_even(q95, 1) AS p95, (SELECT uplift_pct FROM u) AS uplift_pct
FROM g
