flags AS (
  SELECT f.*, f.stored_event <> '' AS has_stored, k.calendar_event,
         k.calendar_event IS NOT NULL AS has_calendar,
         (f.stored_event <> '') OR (k.calendar_event IS NOT NULL) AS has_any
  FROM (SELECT c.*, regexp_replace(coalesce(c.evento, ''), '^\s+|\s+$', '', 'g') AS stored_event,
               CAST(c."timestamp" AS DATE) AS utc_date
        FROM ops c) f
  LEFT JOIN cal k ON f.park_name = k.name AND f.utc_date = k."date")
