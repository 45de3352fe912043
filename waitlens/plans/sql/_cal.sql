cal AS (
  SELECT name, "date", arg_min(event_name, position) AS calendar_event
  FROM (
    SELECT name, position, event_name,
           unnest(generate_series(starts, ends, INTERVAL 1 DAY))::DATE AS "date"
    FROM (
      SELECT name, pos - 1 AS position, e.nombre AS event_name,
             CASE WHEN regexp_full_match(e.desde, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(e.desde AS DATE) END AS starts,
             CASE WHEN regexp_full_match(e.hasta, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(e.hasta AS DATE) END AS ends
      FROM (SELECT name, unnest(eventos) AS e, generate_subscripts(eventos, 1) AS pos
            FROM park_config WHERE eventos IS NOT NULL))
    WHERE starts IS NOT NULL AND ends IS NOT NULL AND starts <= ends)
  GROUP BY name, "date")
