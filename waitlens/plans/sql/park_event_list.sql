SELECT name, CAST(pos - 1 AS INTEGER) AS position, e.nombre AS event_name, e.desde, e.hasta,
       CASE WHEN regexp_full_match(e.desde, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(e.desde AS DATE) END AS starts,
       CASE WHEN regexp_full_match(e.hasta, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(e.hasta AS DATE) END AS ends
FROM (SELECT name, unnest(eventos) AS e, generate_subscripts(eventos, 1) AS pos
      FROM park_config WHERE eventos IS NOT NULL)
