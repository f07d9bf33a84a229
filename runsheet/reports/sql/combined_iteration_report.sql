WITH combining AS (
    SELECT experiment_id,
           coalesce(remove_duplicate_containers, false) AS once_per_container,
           coalesce(warmup_buffer, 0) AS warmup,
           coalesce(iterations, 1) * greatest(len(memory_settings), 1) AS sheets
    FROM experiments
    WHERE combine_sheets AND sheets <> 1 AND sheets >= warmup
), kept AS (
    SELECT *
    FROM judged_runs JOIN combining USING (experiment_id)
    WHERE iteration >= warmup
    QUALIFY NOT invalidated AND NOT (once_per_container AND uuid IS NOT NULL AND row_number() OVER (
        PARTITION BY experiment_id, memory_setting, uuid ORDER BY received_at, run_id) > 1)
), members AS (
    SELECT *,
           unnest(['zAll', 'iteration', 'newcontainer', 'vmID[iteration]']) AS category,
           unnest(['Final Results:', iteration::VARCHAR, newcontainer::VARCHAR,
                   vm_id || '[' || iteration || ']']) AS value
    FROM kept
)
SELECT experiment_id, memory_setting, category, value,
       count(*) AS uses,
       coalesce(sum(newcontainer), 0)::BIGINT AS sum_newcontainer,
       round_even(100 * coalesce(sum(runtime), 0) / uses, 0)::BIGINT * 0.01 AS avg_runtime,
       round_even(100 * coalesce(sum(latency), 0) / uses, 0)::BIGINT * 0.01 AS avg_latency
FROM members
WHERE value IS NOT NULL
GROUP BY experiment_id, memory_setting, category, value
