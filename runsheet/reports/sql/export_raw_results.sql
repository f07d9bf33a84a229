SELECT run_id,
       row_number() OVER (PARTITION BY experiment_id, memory_setting, iteration
                          ORDER BY received_at, run_id) AS line_no,
       array_to_string([
           coalesce(replace(replace(replace(cell, ',', ';'), chr(9), '\t'), chr(10), '\n'),
                    '-999999999999')
           FOR cell IN [run_no::VARCHAR, thread_id::VARCHAR,
                        cpu_type || coalesce(' - Model ' || cpu_model, ''),
                        (round_trip_time - runtime)::VARCHAR, extras['message'],
                        newcontainer::VARCHAR, round_trip_time::VARCHAR, runtime::VARCHAR, uuid]
       ], ',') AS line
FROM runs
WHERE version IS NOT NULL
