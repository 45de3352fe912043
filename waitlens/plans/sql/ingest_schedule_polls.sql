WITH docs AS (
  SELECT row_number() OVER () AS row_key, park_name, requested_date, fetched_at,
         CAST(payload AS JSON) -> '$.schedule' AS sched
  FROM schedule_polls
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
entries AS (
  SELECT row_key, pos, e
  FROM (SELECT row_key, unnest(CAST(sched AS JSON[])) AS e,
               generate_subscripts(CAST(sched AS JSON[]), 1) AS pos
        FROM docs WHERE json_type(sched) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'),
firsts AS (
  SELECT d.row_key, arg_min(x.e, x.pos) AS e
  FROM docs d JOIN entries x ON x.row_key = d.row_key
  WHERE x.e ->> '$.date' = strftime(d.requested_date, '%Y-%m-%d')
    AND x.e ->> '$.type' = 'OPERATING'
  GROUP BY d.row_key),
parsed AS (
  SELECT d.park_name, d.requested_date, d.fetched_at,
         TRY_CAST(f.e ->> '$.openingTime' AS TIMESTAMPTZ) AS opening_time,
         TRY_CAST(f.e ->> '$.closingTime' AS TIMESTAMPTZ) AS closing_time
  FROM docs d JOIN firsts f ON f.row_key = d.row_key),
resolved AS (
  SELECT p.park_id, x.requested_date AS "date", x.fetched_at, x.opening_time, x.closing_time
  FROM parsed x JOIN parks p ON p.park_name = x.park_name
  WHERE x.opening_time IS NOT NULL AND x.closing_time IS NOT NULL),
earliest AS (
  SELECT park_id, "date",
         arg_min(opening_time, (fetched_at, opening_time, closing_time)) AS opening_time,
         arg_min(closing_time, (fetched_at, opening_time, closing_time)) AS closing_time
  FROM resolved GROUP BY park_id, "date")
SELECT f.park_id, f."date", f.opening_time, f.closing_time
FROM earliest f
WHERE NOT EXISTS (SELECT 1 FROM park_schedules s WHERE s.park_id = f.park_id AND s."date" = f."date")
