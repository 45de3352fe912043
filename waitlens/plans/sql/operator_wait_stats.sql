-- with: obs zones clean ops
SELECT operator, count(*) AS rows, round_even(avg(wait_time), 1) AS mean,
       round_even(quantile_cont(wait_time, 0.5), 1) AS median,
       round_even(quantile_cont(wait_time, 0.25), 1) AS p25,
       round_even(quantile_cont(wait_time, 0.75), 1) AS p75,
       round_even(quantile_cont(wait_time, 0.95), 1) AS p95, max(wait_time) AS max_wait
FROM ops GROUP BY operator
