-- with: obs zones clean ops cal flags
SELECT stored_event AS event_name, count(*) AS rows, avg(wait_time) AS mean_wait
FROM flags WHERE has_stored GROUP BY stored_event HAVING count(*) > 100
ORDER BY mean_wait DESC, event_name LIMIT 15
