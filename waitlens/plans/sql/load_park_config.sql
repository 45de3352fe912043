SELECT name, slug, entity_id, continent, country, city, timezone,
       coalesce(operator, 'Independent') AS operator,
       CAST(coalesce(len(eventos), 0) AS INTEGER) AS n_events
FROM park_config
