WITH members AS (
    SELECT *, unnest(list_distinct(output_groups)) AS category
    FROM (SELECT *,
                 list_intersect(output_groups, [
                     if(count(scalars['vmID']) OVER report > 0, 'vmuptime', NULL),
                     if(count(scalars['containerID']) OVER report > 0, 'uuid', NULL)
                 ]) AS superseded
          FROM folder_runs JOIN experiments USING (experiment_id)
          WINDOW report AS (PARTITION BY experiment_id, folder))
), sized AS (
    SELECT *, scalars[category] AS value,
           count(DISTINCT scalars[category]) OVER (PARTITION BY experiment_id, folder, category)
               AS unique_values,
           list_concat(superseded, ignore_from_all, ignore_from_groups, ignore_by_group[category])
               AS hidden
    FROM members
    WHERE scalars[category] IS NOT NULL AND NOT list_contains(superseded, category)
)
SELECT experiment_id, folder, category, value, attribute,
       list_sort(list(DISTINCT scalars[attribute])) AS value_list, unique_values
FROM (SELECT *, unnest(list_distinct(show_as_list)) AS attribute FROM sized)
WHERE scalars[attribute] IS NOT NULL AND NOT list_contains(hidden, attribute)
GROUP BY experiment_id, folder, category, value, attribute, unique_values
