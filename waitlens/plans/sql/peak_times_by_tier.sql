-- with: obs zones clean
WITH h AS (SELECT tier, local_hour, quantile_cont(wait_time, 0.5) AS m FROM clean
           WHERE tier IS NOT NULL GROUP BY tier, local_hour),
d AS (SELECT tier, isodow(CAST("timestamp" AS DATE)) - 1 AS wd, quantile_cont(wait_time, 0.5) AS m
      FROM clean WHERE tier IS NOT NULL GROUP BY ALL),
ph AS (SELECT tier, arg_max(local_hour, (m, -local_hour)) AS peak_hour, max(m) AS peak_hour_median
       FROM h GROUP BY tier),
pd AS (SELECT tier, arg_max(wd, (m, -wd)) AS peak_weekday_num, max(m) AS peak_weekday_median
       FROM d GROUP BY tier)
SELECT ph.tier, ph.peak_hour, ph.peak_hour_median, pd.peak_weekday_num, pd.peak_weekday_median
FROM ph JOIN pd ON ph.tier = pd.tier
