-- with: obs zones clean
SELECT continent, isodow(CAST("timestamp" AS DATE)) - 1 AS weekday_num,
       avg(wait_time) FILTER (WHERE local_hour = 0) AS "0",
       avg(wait_time) FILTER (WHERE local_hour = 1) AS "1",
       avg(wait_time) FILTER (WHERE local_hour = 2) AS "2",
       avg(wait_time) FILTER (WHERE local_hour = 3) AS "3",
       avg(wait_time) FILTER (WHERE local_hour = 4) AS "4",
       avg(wait_time) FILTER (WHERE local_hour = 5) AS "5",
       avg(wait_time) FILTER (WHERE local_hour = 6) AS "6",
       avg(wait_time) FILTER (WHERE local_hour = 7) AS "7",
       avg(wait_time) FILTER (WHERE local_hour = 8) AS "8",
       avg(wait_time) FILTER (WHERE local_hour = 9) AS "9",
       avg(wait_time) FILTER (WHERE local_hour = 10) AS "10",
       avg(wait_time) FILTER (WHERE local_hour = 11) AS "11",
       avg(wait_time) FILTER (WHERE local_hour = 12) AS "12",
       avg(wait_time) FILTER (WHERE local_hour = 13) AS "13",
       avg(wait_time) FILTER (WHERE local_hour = 14) AS "14",
       avg(wait_time) FILTER (WHERE local_hour = 15) AS "15",
       avg(wait_time) FILTER (WHERE local_hour = 16) AS "16",
       avg(wait_time) FILTER (WHERE local_hour = 17) AS "17",
       avg(wait_time) FILTER (WHERE local_hour = 18) AS "18",
       avg(wait_time) FILTER (WHERE local_hour = 19) AS "19",
       avg(wait_time) FILTER (WHERE local_hour = 20) AS "20",
       avg(wait_time) FILTER (WHERE local_hour = 21) AS "21",
       avg(wait_time) FILTER (WHERE local_hour = 22) AS "22",
       avg(wait_time) FILTER (WHERE local_hour = 23) AS "23"
FROM clean GROUP BY continent, weekday_num
