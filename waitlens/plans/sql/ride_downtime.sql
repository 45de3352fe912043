-- with: obs
SELECT park_name, ride_name, total, incidents, round_even(100.0 * incidents / total, 1) AS pct
FROM (SELECT park_name, ride_name, count(*) AS total,
             count(*) FILTER (WHERE status IN ('DOWN', 'CLOSED')) AS incidents
      FROM obs WHERE wait_time IS NOT NULL GROUP BY park_name, ride_name)
WHERE total > 500 AND incidents > 0
ORDER BY pct DESC, park_name, ride_name
LIMIT 20
