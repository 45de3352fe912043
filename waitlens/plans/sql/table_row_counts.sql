SELECT 'parks' AS table_name, count(*) AS rows FROM parks
UNION ALL
SELECT 'rides' AS table_name, count(*) AS rows FROM rides
UNION ALL
SELECT 'wait_times' AS table_name, count(*) AS rows FROM wait_times
UNION ALL
SELECT 'park_schedules' AS table_name, count(*) AS rows FROM park_schedules
UNION ALL
SELECT 'holidays' AS table_name, count(*) AS rows FROM holidays
UNION ALL
SELECT 'report_queue' AS table_name, count(*) AS rows FROM report_queue
UNION ALL
SELECT 'park_config' AS table_name, count(*) AS rows FROM park_config
UNION ALL
SELECT 'live_polls' AS table_name, count(*) AS rows FROM live_polls
UNION ALL
SELECT 'schedule_polls' AS table_name, count(*) AS rows FROM schedule_polls
UNION ALL
SELECT 'tier_sheet' AS table_name, count(*) AS rows FROM tier_sheet
UNION ALL
SELECT 'park_locations' AS table_name, count(*) AS rows FROM park_locations
UNION ALL
SELECT 'forecast_requests' AS table_name, count(*) AS rows FROM forecast_requests
