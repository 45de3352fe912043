-- with: obs zones clean ops
SELECT operator, local_hour,
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 0) AS "0",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 1) AS "1",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 2) AS "2",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 3) AS "3",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 4) AS "4",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 5) AS "5",
       quantile_cont(wait_time, 0.5) FILTER (WHERE isodow(CAST("timestamp" AS DATE)) - 1 = 6) AS "6"
FROM ops GROUP BY operator, local_hour
