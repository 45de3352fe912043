-- with: obs zones clean
SELECT park_name, ride_name, count(*) AS rows FROM clean WHERE tier IS NULL
GROUP BY park_name, ride_name ORDER BY rows DESC, park_name, ride_name LIMIT 20
