WITH facts AS (
  SELECT s.park_id, s."date" AS report_date, r.ride_name, r.tier, w.wait_time
  FROM park_schedules s
  JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id
   AND w."timestamp" BETWEEN s.opening_time AND s.closing_time
  WHERE w.status = 'OPERATING' AND w.wait_time IS NOT NULL AND r.tier IN (1, 2)),
g AS (SELECT park_id, report_date, tier, ride_name, round(avg(wait_time)::DECIMAL(18, 6), 1) AS a
      FROM facts GROUP BY ALL HAVING count(*) >= 3),
firsts AS (SELECT park_id, report_date, tier, arg_max(ride_name, (a, -0)) AS x,
                  first(ride_name ORDER BY a DESC, ride_name) AS ride_name
           FROM g GROUP BY park_id, report_date, tier),
star AS (SELECT park_id, report_date, arg_min(ride_name, tier) AS star_ride, min(tier) AS star_tier
         FROM firsts GROUP BY park_id, report_date)
SELECT s.park_id, s."date" AS report_date, coalesce(t.star_ride, '—') AS star_ride,
       CAST(t.star_tier AS INTEGER) AS star_tier
FROM park_schedules s LEFT JOIN star t ON t.park_id = s.park_id AND t.report_date = s."date"
