zones AS (
  SELECT name, min(timezone) AS timezone FROM park_config
  WHERE timezone IS NOT NULL GROUP BY name)
