WITH sized AS (
    SELECT experiment_id, coalesce(threads, 10) AS workers, coalesce(total_runs, 10) AS calls,
           coalesce(iterations, 1) AS sheets, list_distinct(memory_settings) AS sizes,
           if(len(function_names) > 1, range(len(function_names)), [NULL]) AS stages
    FROM experiments
    WHERE workers BETWEEN 1 AND calls
), slots AS (
    SELECT experiment_id, memory_setting, iteration::INT AS iteration, thread_id::INT AS thread_id,
           run_no::INT AS run_no, stage::INT AS stage
    FROM sized, unnest(if(len(sizes) > 0, sizes, [0])) m(memory_setting),
         unnest(range(sheets)) i(iteration), unnest(range(workers)) t(thread_id),
         unnest(range(calls // workers)) r(run_no), unnest(stages) s(stage)
)
SELECT slots.*, if(count(run_id) > 0, 'failed', 'no_record') AS status, count(run_id) AS failures,
       last(extras['errorMessage'] ORDER BY received_at, run_id) AS error
FROM slots
LEFT JOIN runs ON slots.experiment_id = runs.experiment_id
    AND slots.memory_setting = runs.memory_setting AND slots.iteration = runs.iteration
    AND slots.thread_id = runs.thread_id AND slots.run_no = runs.run_no
    AND slots.stage IS NOT DISTINCT FROM runs.stage
GROUP BY ALL
HAVING count(version) = 0
