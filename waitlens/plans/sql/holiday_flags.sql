-- with: obs
SELECT o.measurement_id, o.park_id,
       CASE WHEN h.country IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
FROM obs o
LEFT JOIN (SELECT DISTINCT country, "date" FROM holidays) h
  ON o.country = h.country AND CAST(o."timestamp" AS DATE) = h."date"
