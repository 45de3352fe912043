-- with: obs zones clean
SELECT count(wait_time) AS count, avg(wait_time) AS mean, stddev_samp(wait_time) AS std,
       min(wait_time) AS min, quantile_cont(wait_time, 0.25) AS p25,
       quantile_cont(wait_time, 0.5) AS p50, quantile_cont(wait_time, 0.75) AS p75,
       quantile_cont(wait_time, 0.9) AS p90, quantile_cont(wait_time, 0.95) AS p95,
       quantile_cont(wait_time, 0.99) AS p99, max(wait_time) AS max,
       skewness(wait_time) AS skewness, kurtosis(wait_time) AS kurtosis
FROM clean
