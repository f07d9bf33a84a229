WITH measured AS (
    SELECT run_id,
           (function_memory + cpu_user_delta + cpu_kernel_delta + nullif(user_runtime, 0)) IS NULL
               AS error,
           if(error, NULL, function_memory::BIGINT) AS memory,
           if(error, NULL, cpu_user_delta + cpu_kernel_delta) AS busy,
           nullif(user_runtime, 0) AS elapsed,
           if(memory / 1792 - busy / elapsed < 1e-1, memory / 1792 * 11e-1, busy / elapsed) AS x
    FROM runs
    WHERE version IS NOT NULL AND platform = 'AWS Lambda' AND lang = 'python'
)
SELECT run_id,
       round_even(1000 * memory / 1792, 0)::BIGINT * 0.001 AS available_cpus,
       round_even(1000 * busy / elapsed, 0)::BIGINT * 0.001 AS utilized_cpus,
       if(error, NULL, least(greatest(round_even(556e-6 * x + 12346e-6, 0), 128), 10240))::INT
           AS recommended_memory,
       if(error, NULL, least(greatest(round_even((x - 12346e-6) / 556e-6, 0), 128), 10240))::INT
           AS needed_memory,
       error
FROM measured
