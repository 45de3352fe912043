-- with: obs
SELECT o.park_name, k.name IS NOT NULL AS has_config, false AS has_timezone
FROM (SELECT DISTINCT park_name FROM obs) o
LEFT JOIN (SELECT name, bool_or(timezone IS NOT NULL) AS zone_known FROM park_config GROUP BY name) k
  ON o.park_name = k.name
WHERE k.name IS NULL OR NOT k.zone_known
