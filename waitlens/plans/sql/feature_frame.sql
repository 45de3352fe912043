-- with: obs
WITH tf AS (
  SELECT o.measurement_id, o.park_id, o.ride_id, o.park_name, o.tier, o."timestamp", o.wait_time,
         CASE WHEN o.evento IS NOT NULL AND o.evento <> '' THEN 1 ELSE 0 END AS has_event,
         CASE WHEN h.country IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
  FROM obs o
  LEFT JOIN (SELECT DISTINCT country, "date" FROM holidays) h
    ON o.country = h.country AND CAST(o."timestamp" AS DATE) = h."date"
  WHERE o.status = 'OPERATING' AND o.wait_time BETWEEN 1 AND 120),
codes AS (
  SELECT park_name, CAST(row_number() OVER (ORDER BY park_name) - 1 AS INTEGER) AS park_encoded
  FROM (SELECT DISTINCT park_name FROM tf WHERE park_name IS NOT NULL)),
f AS (
  SELECT tf.*,
    lag(CAST(wait_time AS DOUBLE), 1) OVER w AS lag_1,
    lag(CAST(wait_time AS DOUBLE), 4) OVER w AS lag_4,
    lag(CAST(wait_time AS DOUBLE), 96) OVER w AS lag_96,
    lag(CAST(wait_time AS DOUBLE), 672) OVER w AS lag_672,
    CASE WHEN count(*) OVER (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id
                             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN avg(CAST(wait_time AS DOUBLE)) OVER (PARTITION BY ride_id
              ORDER BY "timestamp", measurement_id, park_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    END AS roll_mean_4,
    CASE WHEN count(*) OVER (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id
                             ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING) = 96
         THEN avg(CAST(wait_time AS DOUBLE)) OVER (PARTITION BY ride_id
              ORDER BY "timestamp", measurement_id, park_id ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
    END AS roll_mean_96,
    CASE WHEN count(*) OVER (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id
                             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN max(CAST(wait_time AS DOUBLE)) OVER (PARTITION BY ride_id
              ORDER BY "timestamp", measurement_id, park_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    END AS roll_max_4
  FROM tf
  WINDOW w AS (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id))
SELECT f.measurement_id, f.park_id, f.ride_id, f."timestamp", f.wait_time,
       hour(f."timestamp") AS hour, isodow(CAST(f."timestamp" AS DATE)) - 1 AS dayofweek,
       month(f."timestamp") AS month,
       CASE WHEN isodow(CAST(f."timestamp" AS DATE)) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       f.is_holiday, f.has_event, COALESCE(c.park_encoded, 0) AS park_encoded,
       COALESCE(f.tier, 0) AS tier,
       f.lag_1, f.lag_4, f.lag_96, f.lag_672, f.roll_mean_4, f.roll_mean_96, f.roll_max_4
FROM f LEFT JOIN codes c ON f.park_name = c.park_name
WHERE f.lag_1 IS NOT NULL AND f.lag_4 IS NOT NULL AND f.lag_96 IS NOT NULL
