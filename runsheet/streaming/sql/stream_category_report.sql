SELECT experiment_id, category, groups[category] AS value,
       count(*) AS uses,
       coalesce(sum(newcontainer), 0)::BIGINT AS sum_newcontainer,
       round_even(100 * coalesce(sum(runtime), 0) / uses, 0)::BIGINT * 0.01 AS avg_runtime,
       round_even(100 * coalesce(sum(latency), 0) / uses, 0)::BIGINT * 0.01 AS avg_latency
FROM (SELECT *, unnest(['cpuType', 'newcontainer', 'functionMemory', 'zAll']) AS category
      FROM judged_runs
      WHERE NOT invalidated)
GROUP BY experiment_id, category, value
