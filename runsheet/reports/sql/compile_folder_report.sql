WITH kept AS (
    SELECT *
    FROM folder_runs JOIN experiments USING (experiment_id)
    WHERE source IN ('runner', 'notebook')
    QUALIFY (remove_duplicate_containers AND scalars['uuid'] IS NOT NULL AND row_number() OVER (
                PARTITION BY experiment_id, folder, scalars['uuid'] ORDER BY file_id) > 1
            ) IS NOT TRUE
        AND list_bool_or([lower(scalars[rule.key]) = lower(rule.value)
                          FOR rule IN map_entries(invalidators)]) IS NOT TRUE
), members AS (
    SELECT experiment_id, folder, category, scalars[category] AS value, scalars, show_as_sum,
           list_concat(ignore_from_all, ignore_from_groups, ignore_by_group[category], show_as_list)
               AS hidden,
           count(*) OVER (PARTITION BY experiment_id, folder, category, scalars[category]) AS uses
    FROM (SELECT *, unnest(list_distinct(output_groups)) AS category FROM kept)
    WHERE scalars[category] IS NOT NULL
), totals AS (
    SELECT experiment_id, folder, category, value, cell.key AS attribute,
           if(list_contains(show_as_sum, cell.key), 'sum', 'avg') AS measure, uses,
           sum(cell.value::DECIMAL(38, 10)) AS total
    FROM (SELECT * EXCLUDE (scalars), unnest(map_entries(scalars)) AS cell FROM members)
    WHERE regexp_full_match(cell.value, '-?[0-9]+(\.[0-9]+)?')
      AND list_contains(hidden, cell.key) IS NOT TRUE
    GROUP BY ALL
), divided AS (
    -- Sums of epoch times are too long for doubles, so only the remainder is divided as one.
    SELECT *, trunc(total)::HUGEINT // uses AS whole, total % uses AS rest FROM totals
)
SELECT experiment_id, folder, category, value, attribute, measure, uses,
       if(measure = 'sum', total::DECIMAL(38, 6),
          (whole + round_even(100 * rest / uses, 0)::BIGINT * 0.01)::DECIMAL(38, 6)) AS amount
FROM divided
