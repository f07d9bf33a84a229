WITH members AS (
    SELECT *, unnest(list_intersect(output_groups, map_keys(groups))) AS category
    FROM (SELECT *, count(container_id) OVER (PARTITION BY experiment_id, memory_setting, iteration)
                        AS named
          FROM judged_runs)
    JOIN (SELECT experiment_id, output_groups FROM experiments) USING (experiment_id)
    WHERE NOT (invalidated OR duplicate_container)
)
SELECT experiment_id, memory_setting, iteration, category, groups[category] AS value,
       count(*) AS uses,
       coalesce(sum(newcontainer), 0)::BIGINT AS sum_newcontainer,
       round_even(100 * coalesce(sum(runtime), 0) / uses, 0)::BIGINT * 0.01 AS avg_runtime,
       round_even(100 * coalesce(sum(round_trip_time), 0) / uses, 0)::BIGINT * 0.01
           AS avg_round_trip,
       round_even(100 * coalesce(sum(latency), 0) / uses, 0)::BIGINT * 0.01 AS avg_latency
FROM members
WHERE category <> 'uuid' OR named = 0
GROUP BY experiment_id, memory_setting, iteration, category, value
