WITH used AS (
    SELECT function_name, function_memory, count(*) AS runs, sum(runtime)::BIGINT AS total_runtime,
           sum(runtime) * coalesce(function_memory, 3008) AS mb_ms
    FROM runs
    WHERE version IS NOT NULL AND runtime >= 0
    GROUP BY function_name, function_memory
)
SELECT * EXCLUDE (mb_ms),
       (mb_ms::BIGINT * 0.000001)::DECIMAL(28, 6) AS gb_seconds,
       round_even(mb_ms * 1667 / 1e10, 0)::BIGINT * 0.0001 AS cost,
       round_even(mb_ms * 1667 / (1e6 * runs), 0)::BIGINT * 0.01 AS cost_per_million
FROM used
