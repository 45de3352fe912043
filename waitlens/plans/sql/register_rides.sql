WITH docs AS (
  SELECT park_name, polled_at, CAST(payload AS JSON) -> '$.liveData' AS live
  FROM live_polls
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
ents AS (
  SELECT park_name, polled_at, pos - 1 AS position, e
  FROM (SELECT park_name, polled_at, unnest(CAST(live AS JSON[])) AS e,
               generate_subscripts(CAST(live AS JSON[]), 1) AS pos
        FROM docs WHERE json_type(live) = 'ARRAY')),
attractions AS (
  SELECT park_name, polled_at, position, coalesce(e ->> '$.id', '') AS ride_id,
         coalesce(e ->> '$.name', '') AS ride_name
  FROM ents WHERE json_type(e) = 'OBJECT' AND e ->> '$.entityType' = 'ATTRACTION'),
seen AS (
  SELECT p.park_id, a.ride_id,
         arg_min(a.ride_name, (a.polled_at, a.position, a.ride_name)) AS ride_name
  FROM attractions a JOIN parks p ON p.park_name = a.park_name
  WHERE a.ride_id <> ''
  GROUP BY p.park_id, a.ride_id)
SELECT s.park_id, s.ride_id, s.ride_name, CAST(NULL AS INTEGER) AS tier
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.park_id = s.park_id AND r.ride_id = s.ride_id)
