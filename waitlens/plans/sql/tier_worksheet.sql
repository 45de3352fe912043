-- with: obs
SELECT park_name, ride_name, round_even(avg(wait_time), 1) AS avg_wait_min,
       count(*) AS mediciones, CAST(NULL AS INTEGER) AS tier
FROM obs WHERE wait_time IS NOT NULL AND wait_time <= 180
GROUP BY park_name, ride_name
HAVING count(*) > 100
ORDER BY park_name, avg_wait_min DESC, ride_name
