-- with: obs zones
SELECT o.measurement_id, o.park_id, CAST(o."timestamp" AS DATE) AS utc_date,
       hour(o."timestamp") AS utc_hour, dayname(CAST(o."timestamp" AS DATE)) AS weekday_name,
       isodow(CAST(o."timestamp" AS DATE)) - 1 AS weekday_num, month(o."timestamp") AS month,
       isodow(CAST(o."timestamp" AS DATE)) >= 6 AS is_weekend,
       CAST(date_trunc('week', CAST(o."timestamp" AS DATE)) AS DATE) AS week_start,
       hour(timezone(z.timezone, o."timestamp")) AS local_hour,
       CAST(timezone(z.timezone, o."timestamp") AS DATE) AS local_date
FROM obs o LEFT JOIN zones z ON o.park_name = z.name
