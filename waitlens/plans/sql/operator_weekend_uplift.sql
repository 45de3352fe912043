-- with: obs zones clean ops
WITH u AS (
SELECT operator, park_name, weekday_median, weekend_median,
       CASE WHEN weekend_median IS NOT NULL AND weekday_median > 0
            THEN round_even((weekend_median / weekday_median - 1) * 100, 1) END AS uplift_pct
FROM (SELECT operator, park_name,
             quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) < 6) AS weekday_median,
             quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) >= 6) AS weekend_median
      FROM ops GROUP BY operator, park_name)
)
SELECT operator, count(uplift_pct) AS parks, avg(uplift_pct) AS mean_uplift_pct
FROM u GROUP BY operator
