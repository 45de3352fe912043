clean AS (
  SELECT min(o.measurement_id) AS measurement_id, o.ride_id, o."timestamp", o.weekday, o.status,
         o.wait_time, o.evento, o.park_id, o.ride_name, o.tier, o.park_name, o.country,
         o.continent, hour(timezone(z.timezone, o."timestamp")) AS local_hour
  FROM obs o JOIN zones z ON o.park_name = z.name
  WHERE o.wait_time IS NOT NULL AND o.wait_time <= 300
  GROUP BY ALL)
