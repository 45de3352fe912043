WITH RECURSIVE zones AS (
  SELECT name, min(timezone) AS timezone FROM park_config
  WHERE timezone IS NOT NULL GROUP BY name),
docs AS (
  SELECT park_name, polled_at, CAST(payload AS JSON) -> '$.liveData' AS live
  FROM live_polls
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
polls AS (
  SELECT DISTINCT d.park_name, d.polled_at,
         CAST(timezone(coalesce(z.timezone, 'UTC'), d.polled_at) AS DATE) AS local_date
  FROM docs d LEFT JOIN zones z ON d.park_name = z.name
  WHERE json_type(d.live) = 'ARRAY'
    AND list_contains(list_transform(CAST(d.live AS JSON[]), lambda x: x ->> '$.entityType'),
                      'ATTRACTION')),
kept AS (
  SELECT park_name, local_date, min(polled_at) AS polled_at
  FROM polls GROUP BY park_name, local_date
  UNION ALL
  SELECT k.park_name, k.local_date,
         (SELECT min(p.polled_at) FROM polls p
          WHERE p.park_name IS NOT DISTINCT FROM k.park_name AND p.local_date = k.local_date
            AND p.polled_at >= k.polled_at + INTERVAL 900 SECOND)
  FROM kept k WHERE k.polled_at IS NOT NULL)
SELECT park_name, polled_at FROM kept WHERE polled_at IS NOT NULL
