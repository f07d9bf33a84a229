WITH members AS (
    SELECT *, unnest(['cpuType', 'newcontainer', 'functionMemory', 'zAll']) AS category
    FROM parsed_files
    WHERE source = 'bucket' AND is_json AND is_top_level AND readable
)
SELECT folder, category, if(category = 'zAll', 'Final Results:', texts[category]) AS value,
       count(*) AS uses,
       count(DISTINCT texts['uuid']) AS containers,
       round_even(100 * coalesce(sum(numbers['newcontainer']), 0), 0)::BIGINT * 0.01
           AS sum_newcontainer,
       round_even(100 * coalesce(sum(numbers['runtime']), 0) / uses, 0)::BIGINT * 0.01
           AS avg_runtime,
       round_even(100 * coalesce(sum(numbers['userRuntime']), 0) / uses, 0)::BIGINT * 0.01
           AS avg_user_runtime
FROM members
WHERE value IS NOT NULL
GROUP BY folder, category, value
