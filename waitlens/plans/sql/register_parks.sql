WITH cand AS (
  SELECT name AS park_name,
         arg_min({'country': country, 'continent': continent}, slug) AS c
  FROM park_config GROUP BY name),
new AS (
  SELECT park_name, c.country AS country, c.continent AS continent FROM cand
  WHERE NOT EXISTS (SELECT 1 FROM parks p WHERE p.park_name = cand.park_name))
SELECT CAST((SELECT coalesce(max(park_id), 0) FROM parks)
            + row_number() OVER (ORDER BY park_name NULLS FIRST, country NULLS FIRST,
                                          continent NULLS FIRST) AS BIGINT) AS park_id,
       park_name, country, continent
FROM new
