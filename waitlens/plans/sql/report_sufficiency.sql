WITH facts AS (
  SELECT s.park_id, s."date" AS report_date, w.ride_id, w.status, w.wait_time
  FROM park_schedules s
  JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id
   AND w."timestamp" BETWEEN s.opening_time AND s.closing_time),
stats AS (
  SELECT s.park_id, s."date" AS report_date, coalesce(a.n, 0) AS total_measurements,
         coalesce(a.rides, 0) AS num_rides
  FROM park_schedules s
  LEFT JOIN (SELECT park_id, report_date, count(*) AS n, count(DISTINCT ride_id) AS rides
             FROM facts GROUP BY park_id, report_date) a
    ON a.park_id = s.park_id AND a.report_date = s."date")
SELECT park_id, report_date, total_measurements, num_rides,
       num_rides > 0 AND total_measurements >= num_rides * 6 AS enough,
       CASE WHEN num_rides > 0 AND total_measurements >= num_rides * 6 THEN NULL
            WHEN num_rides = 0 THEN 'no measurements during opening hours'
            ELSE printf('%d measurements for %d rides, %d needed',
                        total_measurements, num_rides, num_rides * 6) END AS skip_reason
FROM stats
