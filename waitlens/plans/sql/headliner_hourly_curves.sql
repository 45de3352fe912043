-- with: obs zones clean
WITH top AS (
  SELECT park_name, ride_name, rank
  FROM (SELECT park_name, ride_name,
               row_number() OVER (PARTITION BY park_name ORDER BY median_wait DESC, ride_name) AS rank
        FROM (SELECT park_name, ride_name, quantile_cont(wait_time, 0.5) AS median_wait
              FROM clean WHERE tier = 1 GROUP BY park_name, ride_name))
  WHERE rank <= 5)
SELECT c.park_name, CAST(t.rank AS INTEGER) AS rank, c.ride_name, c.local_hour, count(*) AS rows,
       quantile_cont(c.wait_time, 0.5) AS median_wait
FROM clean c JOIN top t ON c.park_name = t.park_name AND c.ride_name = t.ride_name
GROUP BY ALL
