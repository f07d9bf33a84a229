WITH settings AS (
    SELECT experiment_id, memory_setting, count(*) AS runs, sum(runtime) / count(*) AS avg_runtime,
           sum(runtime) * memory_setting / count(*) AS mb_ms
    FROM runs
    WHERE version IS NOT NULL AND memory_setting > 0 AND runtime > 0
    GROUP BY experiment_id, memory_setting
)
SELECT * EXCLUDE (mb_ms),
       first(avg_runtime) OVER (sweep ORDER BY memory_setting) / avg_runtime AS speedup,
       lag(avg_runtime) OVER (sweep ORDER BY memory_setting) / avg_runtime AS step_speedup,
       avg_runtime * memory_setting * 1.667e-5 AS cost_per_million,
       row_number() OVER (sweep ORDER BY avg_runtime, memory_setting) = 1 AS is_fastest,
       row_number() OVER (sweep ORDER BY mb_ms, memory_setting) = 1 AS is_cheapest
FROM settings
WINDOW sweep AS (PARTITION BY experiment_id)
QUALIFY count(*) OVER sweep > 1
