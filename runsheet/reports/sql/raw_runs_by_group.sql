WITH members AS (
    SELECT *, groups[category] AS value
    FROM (SELECT r.*, unnest(list_intersect(output_groups, output_raw_of_group)) AS category
          FROM judged_runs r JOIN experiments USING (experiment_id))
    WHERE category NOT IN ('functionMemory', 'zAll') AND value IS NOT NULL
)
SELECT run_id, category, value,
       dense_rank() OVER (PARTITION BY experiment_id, memory_setting, iteration, category
                          ORDER BY if(category = 'newcontainer', newcontainer, 0), value)
           AS group_no,
       row_number() OVER (PARTITION BY experiment_id, memory_setting, iteration, category, value
                          ORDER BY received_at, run_id) AS position
FROM members
