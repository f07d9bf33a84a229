WITH stage_calls AS (
    SELECT *
    FROM runs
    WHERE version IS NOT NULL AND stage IS NOT NULL
    QUALIFY run_id = min(run_id) OVER (PARTITION BY experiment_id, memory_setting, iteration,
                                                    thread_id, run_no, stage, uuid, start_time)
)
SELECT experiment_id, memory_setting, iteration, thread_id, run_no,
       count(*) AS calls,
       count(*) FILTER (newcontainer = 1) AS cold_calls,
       string_agg(stage, '>' ORDER BY stage) AS path,
       sum(runtime)::BIGINT AS total_runtime,
       sum(round_trip_time)::DECIMAL(22, 2) AS total_round_trip,
       max(end_time) - min(start_time) AS elapsed,
       first(stage ORDER BY runtime DESC, stage) FILTER (runtime IS NOT NULL) AS slowest_stage
FROM stage_calls
GROUP BY ALL
