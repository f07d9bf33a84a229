WITH filled AS (
    SELECT experiment_id,
           coalesce(total_runs, 10)::BIGINT AS total,
           coalesce(threads, 10)::BIGINT AS workers,
           coalesce(iterations, 1)::BIGINT AS repeats,
           repeats * greatest(len(memory_settings), 1) AS sheet_count,
           coalesce(warmup_buffer, 0) AS warmup,
           coalesce(combine_sheets, false) AS combining,
           len(function_names) AS stages
    FROM experiments
)
SELECT experiment_id,
       CASE WHEN workers < 1 THEN 'no_threads'
            WHEN workers > total THEN 'threads_exceed_runs'
            WHEN repeats < 1 THEN 'no_iterations'
            ELSE 'ok' END AS status,
       if(status = 'ok', total // workers, NULL) AS runs_per_thread,
       if(status = 'ok', total % workers, NULL) AS unused_runs,
       if(status = 'ok', sheet_count, NULL) AS sheets,
       sheets * workers * runs_per_thread * stages AS planned_calls,
       if(status = 'ok', combining AND sheet_count <> 1 AND warmup <= sheet_count, NULL) AS combine
FROM filled
