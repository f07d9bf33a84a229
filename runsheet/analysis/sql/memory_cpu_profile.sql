SELECT function_name, function_memory,
       count(*) AS runs,
       sum(unit * cpu_user_delta) / count(cpu_user_delta) AS avg_user_ms,
       sum(unit * cpu_kernel_delta) / count(cpu_kernel_delta) AS avg_kernel_ms,
       sum(unit * cpu_idle_delta) / count(cpu_idle_delta) AS avg_idle_ms,
       sum(runtime) / count(runtime) AS avg_runtime
FROM (SELECT *, if(lang = 'python', 1, 10) AS unit FROM runs)
WHERE version IS NOT NULL AND function_name IS NOT NULL AND function_memory IS NOT NULL
GROUP BY ALL
