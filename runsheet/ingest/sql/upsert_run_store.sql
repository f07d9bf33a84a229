SELECT experiment_id, memory_setting, iteration, thread_id, run_no, stage, run_id, uuid, runtime,
       count(*) OVER slot AS deliveries,
       min(received_at) OVER slot AS first_received
FROM runs
WHERE version IS NOT NULL
WINDOW slot AS (PARTITION BY experiment_id, memory_setting, iteration, thread_id, run_no, stage)
QUALIFY row_number() OVER (slot ORDER BY received_at DESC, run_id DESC) = 1
