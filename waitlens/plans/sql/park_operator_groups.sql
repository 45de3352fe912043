SELECT p.park_id, p.park_name, coalesce(k.operator, 'Independent') AS operator_group,
       count(*) OVER (PARTITION BY coalesce(k.operator, 'Independent')) AS parks
FROM parks p
LEFT JOIN (SELECT name, min(operator) AS operator FROM park_config GROUP BY name) k
  ON p.park_name = k.name
