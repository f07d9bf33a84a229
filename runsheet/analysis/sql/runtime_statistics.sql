SELECT experiment_id, memory_setting,
       count(*) AS n,
       sum(runtime) / count(*) AS mean,
       stddev_samp(runtime) AS stddev,
       min(runtime) AS minimum,
       quantile_cont(runtime, 0.25) AS p25,
       quantile_cont(runtime, 0.50) AS p50,
       quantile_cont(runtime, 0.75) AS p75,
       quantile_cont(runtime, 0.95) AS p95,
       quantile_cont(runtime, 0.99) AS p99,
       max(runtime) AS maximum
FROM runs
WHERE version IS NOT NULL AND runtime IS NOT NULL
GROUP BY ALL
