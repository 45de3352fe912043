-- with: obs zones
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT ride_id, "timestamp", weekday, status, wait_time, evento, park_id, ride_name, tier, park_name, country, continent FROM obs)) AS exact_duplicates,
       count(*) FILTER (WHERE wait_time IS NULL) AS null_waits,
       count(*) FILTER (WHERE wait_time < 0) AS negative_waits,
       count(*) FILTER (WHERE wait_time > 300) AS waits_over_300,
       count(*) FILTER (WHERE regexp_replace(coalesce(evento, ''), '^\s+|\s+$', '', 'g') <> '') AS with_event,
       count(*) FILTER (WHERE regexp_replace(coalesce(evento, ''), '^\s+|\s+$', '', 'g') = '') AS without_event,
       count(*) FILTER (WHERE weekday <> dayname(CAST("timestamp" AS DATE))) AS weekday_mismatch,
       count(*) FILTER (WHERE z.name IS NULL) AS missing_local_hour
FROM obs o LEFT JOIN zones z ON o.park_name = z.name
