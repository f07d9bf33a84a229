-- The successful runs, with what their experiment's invalidators and container rule make of them.
SELECT r.*,
       round_trip_time - runtime AS latency,
       coalesce(list_bool_or([lower(extras[rule.key]) = lower(rule.value)
                              FOR rule IN map_entries(invalidators)]), false) AS invalidated,
       coalesce(remove_duplicate_containers, false) AND uuid IS NOT NULL AND row_number() OVER (
           PARTITION BY experiment_id, memory_setting, iteration, uuid ORDER BY received_at, run_id
       ) > 1 AS duplicate_container,
       MAP {'cpuType': cpu_type, 'newcontainer': newcontainer::VARCHAR,
            'functionName': function_name, 'functionMemory': function_memory::VARCHAR,
            'containerID': container_id, 'vmID': vm_id, 'uuid': uuid,
            'zAll': 'Final Results:'} AS groups
FROM runs r LEFT JOIN experiments USING (experiment_id)
WHERE version IS NOT NULL
