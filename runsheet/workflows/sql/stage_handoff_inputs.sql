WITH steps AS (
    SELECT run_id, payload, transitions,
           lag(extras) OVER (PARTITION BY experiment_id, memory_setting, iteration, thread_id,
                                          run_no
                             ORDER BY stage, received_at, run_id) AS handed
    FROM runs JOIN experiments USING (experiment_id)
    WHERE version IS NOT NULL AND stage IS NOT NULL AND pass_payloads
), layers AS (
    SELECT run_id, unnest(map_keys(handed)) AS attribute, unnest(map_values(handed)) AS value,
           'previous' AS origin, 0 AS layer, '' AS old_key
    FROM steps
    UNION ALL
    SELECT run_id, unnest(map_keys(payload)), unnest(map_values(payload)), 'payload', 1, ''
    FROM steps
    UNION ALL
    SELECT run_id, rule.value, handed[rule.key], 'renamed', 2, rule.key
    FROM (SELECT *, unnest(map_entries(transitions)) AS rule FROM steps)
    WHERE rule.value IS NOT NULL AND map_contains(handed, rule.key)
)
SELECT run_id, attribute, value, origin
FROM layers
QUALIFY row_number() OVER (PARTITION BY run_id, attribute ORDER BY layer DESC, old_key DESC) = 1
