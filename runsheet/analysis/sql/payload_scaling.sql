WITH sized AS (
    SELECT *, payload['calcs']::BIGINT AS calcs
    FROM runs
    WHERE version IS NOT NULL AND function_name IS NOT NULL AND function_memory IS NOT NULL
      AND user_runtime IS NOT NULL AND regexp_full_match(payload['calcs'], '[0-9]{1,9}')
)
SELECT function_name, function_memory,
       payload['arraySize'] IS NOT DISTINCT FROM '1000000' AS memory_stress,
       count(*) AS runs,
       count(DISTINCT calcs) AS sizes,
       sum(user_runtime) / count(*) AS avg_user_runtime,
       sum(page_faults_delta) / count(page_faults_delta) AS avg_page_faults,
       if(sizes > 1, regr_slope(user_runtime, calcs / 1000), NULL) AS ms_per_1000_calcs
FROM sized
GROUP BY function_name, function_memory, memory_stress
