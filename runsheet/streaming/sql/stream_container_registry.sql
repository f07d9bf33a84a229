SELECT coalesce(nullif(uuid, ''), nullif(container_id, '')) AS container,
       count(*) AS uses,
       count(*) FILTER (newcontainer = 1) AS cold_starts,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen,
       first(experiment_id ORDER BY received_at, run_id) AS first_experiment,
       first(vm_id ORDER BY received_at, run_id) AS vm_id,
       first(cpu_type ORDER BY received_at, run_id) AS cpu_type,
       count(DISTINCT experiment_id) > 1 AS recycled
FROM runs
WHERE version IS NOT NULL AND container IS NOT NULL
GROUP BY container
