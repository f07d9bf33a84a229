WITH keyed AS (
    SELECT experiment_id, received_at, run_id, nullif(vm_id, '') AS host,
           coalesce(nullif(uuid, ''), nullif(container_id, '')) AS container
    FROM runs
    WHERE version IS NOT NULL
), owned AS (
    SELECT *,
           experiment_id <> first(experiment_id) OVER (
               PARTITION BY container ORDER BY received_at, run_id) AS old_container,
           experiment_id <> first(experiment_id) OVER (
               PARTITION BY host ORDER BY received_at, run_id) AS old_host
    FROM keyed
)
SELECT experiment_id,
       count(DISTINCT container) AS containers,
       count(DISTINCT container) FILTER (old_container) AS recycled_containers,
       count(DISTINCT host) AS hosts,
       count(DISTINCT host) FILTER (old_host) AS recycled_hosts,
       count(container) FILTER (old_container) AS recycled_runs
FROM owned
GROUP BY experiment_id
