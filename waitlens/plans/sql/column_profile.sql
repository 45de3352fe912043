SELECT column_name, data_type, non_null, total - non_null AS nulls,
       round_even(100.0 * (total - non_null) / total, 2) AS null_pct, distinct_values
FROM (
    SELECT 'measurement_id' AS column_name, 'bigint' AS data_type, count(*) AS total,
           count(measurement_id) AS non_null, count(DISTINCT measurement_id) AS distinct_values
    FROM wait_times
    UNION ALL
    SELECT 'ride_id', 'string', count(*), count(ride_id), count(DISTINCT ride_id) FROM wait_times
    UNION ALL
    SELECT 'timestamp', 'timestamp', count(*), count("timestamp"), count(DISTINCT "timestamp")
    FROM wait_times
    UNION ALL
    SELECT 'weekday', 'string', count(*), count(weekday), count(DISTINCT weekday) FROM wait_times
    UNION ALL
    SELECT 'status', 'string', count(*), count(status), count(DISTINCT status) FROM wait_times
    UNION ALL
    SELECT 'wait_time', 'int', count(*), count(wait_time), count(DISTINCT wait_time) FROM wait_times
    UNION ALL
    SELECT 'evento', 'string', count(*), count(evento), count(DISTINCT evento) FROM wait_times
) AS per_column
