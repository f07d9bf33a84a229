WITH measured AS (
    SELECT *, if(lang = 'python', 1, 10) AS unit,
           cpu_user_delta + cpu_kernel_delta + cpu_idle_delta + cpu_iowait_delta + cpu_steal_delta
               AS accounted
    FROM runs
    WHERE version IS NOT NULL AND vm_id <> '' AND accounted IS NOT NULL
)
SELECT vm_id,
       count(*) AS runs,
       count(DISTINCT uuid) AS containers,
       first(cpu_type ORDER BY received_at, run_id) AS cpu_type,
       sum(unit * cpu_steal_delta) / count(*) AS avg_steal_ms,
       sum(unit * cpu_steal_delta) / nullif(sum(unit * accounted), 0) AS steal_share
FROM measured
GROUP BY vm_id
