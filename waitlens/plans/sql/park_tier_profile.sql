-- with: obs zones clean
SELECT park_name, true AS is_total, CAST(NULL AS INTEGER) AS tier, count(*) AS rows,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days,
       count(DISTINCT ride_name) FILTER (WHERE tier IS NOT NULL) AS rides
FROM clean GROUP BY park_name
UNION ALL
SELECT park_name, false, tier, count(*), count(DISTINCT CAST("timestamp" AS DATE)),
       count(DISTINCT ride_name)
FROM clean WHERE tier IS NOT NULL GROUP BY park_name, tier
