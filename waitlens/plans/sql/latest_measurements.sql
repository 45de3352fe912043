SELECT ride_id, CAST(rank AS INTEGER) AS rank, measurement_id, "timestamp", wait_time
FROM (SELECT ride_id, measurement_id, "timestamp", wait_time,
             row_number() OVER (PARTITION BY ride_id ORDER BY "timestamp" DESC, measurement_id DESC) AS rank
      FROM wait_times WHERE status = 'OPERATING' AND wait_time IS NOT NULL)
WHERE rank <= 800
