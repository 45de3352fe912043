-- with: obs
WITH tf AS (
  SELECT o.ride_id, o.measurement_id, o.park_id, o."timestamp", o.wait_time
  FROM obs o
  WHERE o.status = 'OPERATING' AND o.wait_time BETWEEN 1 AND 120),
numbered AS (
  SELECT ride_id, "timestamp", wait_time,
         row_number() OVER (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id) AS rn
  FROM tf),
frame AS (
  SELECT ride_id, hour("timestamp") AS hour, isodow(CAST("timestamp" AS DATE)) - 1 AS dayofweek,
         wait_time,
         CASE WHEN "timestamp" < TIMESTAMP '2026-02-01 00:00:00' THEN 'train'
              WHEN "timestamp" < TIMESTAMP '2026-03-01 00:00:00' THEN 'validation'
              ELSE 'test' END AS split
  FROM numbered WHERE rn > 96),
means AS (
  SELECT ride_id, hour, dayofweek, avg(wait_time) AS baseline_mean
  FROM frame WHERE split = 'train' GROUP BY ride_id, hour, dayofweek),
overall AS (SELECT avg(wait_time) AS global_mean FROM frame WHERE split = 'train'),
scored AS (
  SELECT f.split, abs(coalesce(m.baseline_mean, o.global_mean) - f.wait_time) AS err
  FROM frame f
  LEFT JOIN means m ON f.ride_id = m.ride_id AND f.hour = m.hour AND f.dayofweek = m.dayofweek
  CROSS JOIN overall o
  WHERE f.split <> 'train')
SELECT split, count(*) AS rows, avg(err) AS mae,
       avg(CASE WHEN err <= 10 THEN 1.0 ELSE 0.0 END) * 100 AS within_10_pct
FROM scored GROUP BY split
