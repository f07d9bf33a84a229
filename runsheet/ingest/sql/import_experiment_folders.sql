WITH entries AS (
    SELECT experiment_id, folder,
           is_json AND is_top_level AND readable AS is_run,
           list_filter(names, lambda key: list_contains(ignore_from_all, key) IS NOT TRUE) AS shown
    FROM parsed_files LEFT JOIN experiments USING (experiment_id)
    WHERE source = 'runner'
)
SELECT experiment_id, folder,
       replace(split(folder, '/')[-1], '-', '_') AS table_name,
       count(*) FILTER (is_run) AS runs,
       count(*) FILTER (NOT is_run) AS skipped,
       list_sort(list_distinct(flatten(list(shown) FILTER (is_run)))) AS column_names,
       (runs * len(column_names) - sum(len(shown)) FILTER (is_run))::BIGINT AS missing_cells
FROM entries
GROUP BY experiment_id, folder
HAVING bool_or(is_run)
