WITH cells AS (
    SELECT experiment_id, received_at, all_runs, unnest(map_keys(extras)) AS attribute,
           unnest(map_values(extras)) AS message
    FROM (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS all_runs FROM runs)
)
SELECT experiment_id, attribute, message,
       count(*) AS runs,
       count(*) / all_runs AS share,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM cells
WHERE attribute = 'errorMessage' OR ends_with(attribute, 'Error')
GROUP BY experiment_id, attribute, message, all_runs
