-- with: obs zones
WITH scoped AS (
  SELECT o.*, hour(timezone(z.timezone, o."timestamp")) AS local_hour
  FROM obs o JOIN zones z ON o.park_name = z.name
  WHERE o.wait_time IS NOT NULL AND o.wait_time <= 180),
kept AS (
  SELECT * FROM scoped
  WHERE local_hour BETWEEN (CASE WHEN continent IN ('North America', 'Europe') THEN 9
                                 WHEN continent = 'Oceania' THEN 10 ELSE 9 END)
                       AND (CASE WHEN continent IN ('North America', 'Europe') THEN 23
                                 WHEN continent = 'Oceania' THEN 18 ELSE 22 END)
    AND NOT regexp_matches(lower(ride_name), 'selfie|spot|photo|maze|canoe|village'))
SELECT park_name, ride_name, total, incidents, pct
FROM (SELECT park_name, ride_name, count(*) AS total,
             count(*) FILTER (WHERE status IN ('DOWN', 'CLOSED')) AS incidents,
             round_even(100.0 * count(*) FILTER (WHERE status IN ('DOWN', 'CLOSED')) / count(*), 1) AS pct
      FROM kept GROUP BY park_name, ride_name)
WHERE total > 200 AND incidents > 0 AND pct < 95
ORDER BY pct DESC, park_name, ride_name
LIMIT 15
