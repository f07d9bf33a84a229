WITH invocations AS (
    SELECT *
    FROM runs
    WHERE version IS NOT NULL AND uuid <> '' AND vm_id <> '' AND start_time < end_time
    QUALIFY run_id = min(run_id) OVER (PARTITION BY uuid, start_time)
), crowded AS (
    SELECT a.run_id, a.vm_id, a.function_name, a.function_memory, a.user_runtime,
           count(*) - 1 AS neighbours
    FROM invocations a
    JOIN invocations b
      ON b.vm_id = a.vm_id AND b.start_time <= a.start_time AND a.start_time < b.end_time
    GROUP BY ALL
)
SELECT function_name, function_memory, neighbours,
       count(*) AS calls,
       count(DISTINCT vm_id) AS hosts,
       sum(user_runtime) / count(user_runtime) AS avg_user_runtime
FROM crowded
GROUP BY ALL
