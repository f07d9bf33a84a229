WITH members AS (
    SELECT *, unnest(list_distinct(output_groups)) AS category
    FROM (SELECT *,
                 list_intersect(output_groups, [
                     if(count(scalars['vmID']) OVER report > 0, 'vmuptime', NULL),
                     if(count(scalars['containerID']) OVER report > 0, 'uuid', NULL)
                 ]) AS superseded
          FROM folder_runs JOIN experiments USING (experiment_id)
          WINDOW report AS (PARTITION BY experiment_id, folder))
)
SELECT experiment_id, folder, category, scalars[category] AS value, attribute,
       scalars[attribute] AS item, count(*) AS runs
FROM (SELECT *, unnest(list_distinct(show_as_list)) AS attribute FROM members)
WHERE value IS NOT NULL AND item IS NOT NULL AND NOT list_contains(superseded, category)
  AND NOT list_contains(
      list_concat(superseded, ignore_from_all, ignore_from_groups, ignore_by_group[category]),
      attribute
  )
GROUP BY ALL
