ops AS (
  SELECT c.*, coalesce(k.operator, 'Independent') AS operator
  FROM clean c
  LEFT JOIN (SELECT name, min(operator) AS operator FROM park_config GROUP BY name) k
    ON c.park_name = k.name)
