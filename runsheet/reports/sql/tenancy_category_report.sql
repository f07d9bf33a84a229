WITH placed AS (
    SELECT *, count(*) OVER host AS tenants,
           coalesce(first(cpu_type) OVER (host ORDER BY received_at, run_id), 'unknown') AS cpu
    FROM judged_runs
    WHERE vm_id <> '' AND NOT (invalidated OR duplicate_container)
    WINDOW host AS (PARTITION BY experiment_id, memory_setting, iteration, vm_id)
)
SELECT experiment_id, memory_setting, iteration, cpu || ' - ' || tenants AS tenancy, tenants,
       count(DISTINCT vm_id) AS hosts,
       count(*) AS uses,
       coalesce(sum(newcontainer), 0)::BIGINT AS sum_newcontainer,
       round_even(100 * coalesce(sum(runtime), 0) / uses, 0)::BIGINT * 0.01 AS avg_runtime,
       round_even(100 * coalesce(sum(latency), 0) / uses, 0)::BIGINT * 0.01 AS avg_latency
FROM placed
GROUP BY experiment_id, memory_setting, iteration, tenancy, tenants
