-- with: obs zones clean
SELECT park_name, CAST(rank AS INTEGER) AS rank, ride_name, rows, median_wait
FROM (SELECT park_name, ride_name, rows, median_wait,
             row_number() OVER (PARTITION BY park_name ORDER BY median_wait DESC, ride_name) AS rank
      FROM (SELECT park_name, ride_name, count(*) AS rows, quantile_cont(wait_time, 0.5) AS median_wait
            FROM clean WHERE tier = 1 GROUP BY park_name, ride_name))
WHERE rank <= 8
