SELECT p.park_id, p.park_name, coalesce(k.operator, 'Independent') AS operator,
       CASE WHEN lower(p.park_name) LIKE '%disney%' THEN 'Disney'
            WHEN lower(p.park_name) LIKE '%universal%' THEN 'Universal'
            WHEN lower(p.park_name) LIKE '%six flags%' THEN 'Six Flags'
            ELSE 'Otros' END AS brand
FROM parks p
LEFT JOIN (SELECT name, min(operator) AS operator FROM park_config GROUP BY name) k
  ON p.park_name = k.name
