-- with: obs zones clean ops cal flags
WITH g AS (
  SELECT tier, has_any AS has_event, count(*) AS rows,
         round_even(quantile_cont(wait_time, 0.5), 1) AS median, round_even(avg(wait_time), 1) AS mean
  FROM flags WHERE tier IS NOT NULL GROUP BY tier, has_any)
SELECT g.*,
       CASE WHEN e.median IS NOT NULL AND n.median > 0 THEN (e.median / n.median - 1) * 100 END AS uplift_pct
FROM g LEFT JOIN g e ON e.tier = g.tier AND e.has_event
       LEFT JOIN g n ON n.tier = g.tier AND NOT n.has_event
