-- with: obs
SELECT park_name, ride_name, status, count(*) AS rows,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY park_name, ride_name) AS pct
FROM obs GROUP BY park_name, ride_name, status
