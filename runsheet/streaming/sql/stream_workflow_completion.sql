WITH stages AS (
    SELECT experiment_id, memory_setting, iteration, thread_id, run_no, stage,
           len(function_names) AS planned,
           last(runtime ORDER BY received_at, run_id) AS runtime,
           min(received_at) AS first_received
    FROM runs JOIN experiments USING (experiment_id)
    WHERE version IS NOT NULL AND stage >= 0 AND stage < len(function_names)
    GROUP BY ALL
), chains AS (
    SELECT experiment_id, memory_setting, iteration, thread_id, run_no, planned,
           list(stage) AS seen, sum(runtime) AS runtime, max(first_received) AS latest
    FROM stages
    GROUP BY ALL
)
SELECT experiment_id, memory_setting, iteration, thread_id, run_no,
       len(seen)::INT AS stages_seen,
       [stage::INT FOR stage IN range(planned) IF NOT list_contains(seen, stage)] AS missing_stages,
       len(missing_stages) = 0 AS complete,
       coalesce(runtime, 0)::BIGINT AS total_runtime,
       if(complete, latest, NULL) AS completed_at
FROM chains
