-- with: obs zones clean ops cal flags
WITH base AS (SELECT park_name, avg(wait_time) AS baseline FROM flags WHERE NOT has_stored GROUP BY park_name),
ev AS (SELECT park_name, stored_event AS event_name, count(*) AS rows, avg(wait_time) AS event_mean
       FROM flags WHERE has_stored GROUP BY park_name, stored_event HAVING count(*) > 100)
SELECT e.park_name, e.event_name, e.rows, e.event_mean, b.baseline,
       round_even(e.event_mean - b.baseline, 1) AS diff_min,
       CASE WHEN b.baseline <> 0 THEN round_even(100.0 * round_even(e.event_mean - b.baseline, 1) / b.baseline, 1) END AS diff_pct
FROM ev e JOIN base b ON e.park_name = b.park_name
