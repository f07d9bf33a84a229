SELECT run_id,
       count(*) OVER pool AS tenants,
       coalesce(first(cpu_type) OVER (pool ORDER BY received_at, run_id), 'unknown')
           || ' - ' || tenants AS tenancy,
       vm_id || '[' || iteration || ']' AS vm_iteration,
       count(*) OVER sheet AS iteration_tenants,
       coalesce(first(cpu_type) OVER (sheet ORDER BY received_at, run_id), 'unknown')
           || ' - ' || iteration_tenants AS iteration_tenancy
FROM runs
WHERE version IS NOT NULL AND vm_id <> ''
WINDOW pool AS (PARTITION BY experiment_id, memory_setting, vm_id),
       sheet AS (PARTITION BY experiment_id, memory_setting, vm_id, iteration)
