obs AS (
  SELECT w.measurement_id, w.ride_id, w."timestamp", w.weekday, w.status, w.wait_time, w.evento,
         r.park_id, r.ride_name, r.tier, p.park_name, p.country, p.continent
  FROM wait_times w
  JOIN rides r ON w.ride_id = r.ride_id
  JOIN parks p ON r.park_id = p.park_id)
