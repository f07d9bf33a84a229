SELECT ['cpu_and_start', 'cpu', 'start', 'all'][grouping(cpu_label, newcontainer) + 1] AS level,
       cpu_label, newcontainer,
       count(*) AS uses,
       count(*) FILTER (is_cold) AS cold_starts,
       round_even(100 * coalesce(sum(runtime), 0) / uses, 0)::BIGINT * 0.01 AS avg_runtime,
       round_even(100 * coalesce(sum(user_runtime), 0) / uses, 0)::BIGINT * 0.01
           AS avg_user_runtime,
       round_even(100 * coalesce(sum(round_trip_time - runtime), 0) / uses, 0)::BIGINT * 0.01
           AS avg_latency
FROM (SELECT *, cpu_type || coalesce(' - Model ' || cpu_model, '') AS cpu_label,
             newcontainer = 1 AS is_cold
      FROM runs
      WHERE version IS NOT NULL)
GROUP BY CUBE (cpu_label, newcontainer)
HAVING count(*) > 0
