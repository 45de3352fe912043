WITH polled AS (
  SELECT DISTINCT s.park_id, s.date, w."timestamp" AS moment
  FROM park_schedules s JOIN rides r ON r.park_id = s.park_id
  JOIN wait_times w ON w.ride_id = r.ride_id AND w."timestamp" BETWEEN s.opening_time AND s.closing_time),
points AS (
  SELECT park_id, date, moment FROM polled
  UNION ALL SELECT park_id, date, opening_time FROM park_schedules WHERE opening_time <= closing_time
  UNION ALL SELECT park_id, date, closing_time FROM park_schedules WHERE opening_time <= closing_time),
gaps AS (
  SELECT park_id, date, moment,
         (epoch_us(lead(moment) OVER (PARTITION BY park_id, date ORDER BY moment)) - epoch_us(moment)) / 6e7 AS minutes
  FROM points),
longest AS (
  SELECT park_id, date, moment, minutes FROM gaps WHERE minutes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY park_id, date ORDER BY minutes DESC, moment) = 1)
SELECT s.park_id, s.date AS report_date,
       (SELECT count(*) FROM polled p WHERE p.park_id = s.park_id AND p.date = s.date) AS poll_times,
       l.minutes AS longest_gap_minutes, l.moment AS gap_start
FROM park_schedules s LEFT JOIN longest l ON l.park_id = s.park_id AND l.date = s.date
