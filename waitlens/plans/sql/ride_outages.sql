WITH polls AS (
  SELECT ride_id, "timestamp" AS moment, arg_max(status, measurement_id) AS status
  FROM wait_times GROUP BY ALL),
numbered AS (
  SELECT *, lead(moment) OVER w AS next_moment, count(*) FILTER (status <> 'DOWN') OVER w AS run
  FROM polls WINDOW w AS (PARTITION BY ride_id ORDER BY moment)),
runs AS (
  SELECT ride_id, min(moment) AS started_at, last(next_moment ORDER BY moment) AS ended_at, count(*) AS polls_down
  FROM numbered WHERE status = 'DOWN' GROUP BY ride_id, run)
SELECT r.park_id, r.ride_id, r.ride_name, started_at, ended_at, polls_down,
       (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS minutes
FROM runs JOIN rides r ON r.ride_id = runs.ride_id
