-- with: obs
SELECT o.measurement_id, o.park_id, o.ride_id, o.park_name, o.tier, o."timestamp", o.wait_time,
       CASE WHEN o.evento IS NOT NULL AND o.evento <> '' THEN 1 ELSE 0 END AS has_event,
       CASE WHEN h.country IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
FROM obs o
LEFT JOIN (SELECT DISTINCT country, "date" FROM holidays) h
  ON o.country = h.country AND CAST(o."timestamp" AS DATE) = h."date"
WHERE o.status = 'OPERATING' AND o.wait_time BETWEEN 1 AND 120
