WITH docs AS (
  SELECT park_name, polled_at, CAST(payload AS JSON) -> '$.liveData' AS live
  FROM live_polls
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
ents AS (
  SELECT park_name, polled_at, CAST(pos - 1 AS INTEGER) AS position, e
  FROM (SELECT park_name, polled_at, unnest(CAST(live AS JSON[])) AS e,
               generate_subscripts(CAST(live AS JSON[]), 1) AS pos
        FROM docs WHERE json_type(live) = 'ARRAY'))
SELECT park_name, polled_at, position,
       coalesce(e ->> '$.id', '') AS ride_id, coalesce(e ->> '$.name', '') AS ride_name,
       coalesce(e ->> '$.status', '') AS status,
       CAST(trunc(TRY_CAST(e ->> '$.queue.STANDBY.waitTime' AS DOUBLE)) AS INTEGER) AS wait_time
FROM ents
WHERE json_type(e) = 'OBJECT' AND e ->> '$.entityType' = 'ATTRACTION'
