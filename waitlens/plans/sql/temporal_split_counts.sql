-- with: obs
WITH tf AS (
  SELECT o.ride_id, o.measurement_id, o.park_id, o."timestamp"
  FROM obs o
  WHERE o.status = 'OPERATING' AND o.wait_time BETWEEN 1 AND 120),
numbered AS (
  SELECT "timestamp",
         row_number() OVER (PARTITION BY ride_id ORDER BY "timestamp", measurement_id, park_id) AS rn
  FROM tf),
complete AS (
  SELECT CASE WHEN "timestamp" < TIMESTAMP '2026-02-01 00:00:00' THEN 'train'
              WHEN "timestamp" < TIMESTAMP '2026-03-01 00:00:00' THEN 'validation'
              ELSE 'test' END AS split, "timestamp"
  FROM numbered WHERE rn > 96)
SELECT s.split, COUNT(c."timestamp") AS rows, MIN(c."timestamp") AS first_ts,
       MAX(c."timestamp") AS last_ts
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN complete c ON c.split = s.split
GROUP BY s.split
