WITH invocations AS (
    SELECT *
    FROM runs
    WHERE version IS NOT NULL AND uuid <> '' AND start_time IS NOT NULL
    QUALIFY run_id = min(run_id) OVER (PARTITION BY uuid, start_time)
)
SELECT run_id, uuid,
       row_number() OVER life AS use_no,
       min(start_time) OVER life AS first_start,
       use_no = 1 AS is_first,
       start_time - lag(end_time) OVER life AS idle_ms,
       newcontainer = if(is_first, 1, 0) AS flag_agrees
FROM invocations
WINDOW life AS (PARTITION BY uuid ORDER BY start_time)
