-- with: obs
SELECT park_name, ride_name, rows, round_even(m, 1) AS mean_wait
FROM (SELECT park_name, ride_name, count(*) AS rows, avg(wait_time) AS m
      FROM obs WHERE wait_time IS NOT NULL AND wait_time <= 180 AND tier = 1
      GROUP BY park_name, ride_name)
WHERE rows > 200
ORDER BY m DESC, park_name, ride_name
LIMIT 20
