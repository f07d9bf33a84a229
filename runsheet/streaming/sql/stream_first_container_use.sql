SELECT experiment_id, memory_setting, iteration, uuid, run_id, received_at, newcontainer, runtime,
       count(*) OVER container - 1 AS dropped
FROM runs
WHERE version IS NOT NULL AND uuid IS NOT NULL
WINDOW container AS (PARTITION BY experiment_id, memory_setting, iteration, uuid)
QUALIFY row_number() OVER (container ORDER BY received_at, run_id) = 1
