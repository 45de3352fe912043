WITH per_park AS (
  SELECT p.park_id, p.park_name, count(w.ride_id) AS rows, max(w."timestamp") AS last_saved
  FROM parks p
  LEFT JOIN rides r ON r.park_id = p.park_id
  LEFT JOIN wait_times w ON w.ride_id = r.ride_id
  GROUP BY p.park_id, p.park_name)
SELECT park_id, park_name, rows, last_saved, CAST(NULL AS BIGINT) AS active_parks FROM per_park
UNION ALL
SELECT NULL, NULL, sum(rows), max(last_saved), count(*) FILTER (WHERE rows > 0) FROM per_park
