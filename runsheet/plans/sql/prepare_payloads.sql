WITH positions AS (
    SELECT experiment_id,
           unnest(range(coalesce(max(entries) FILTER (origin = 'folder'),
                                 max(entries) FILTER (origin = 'list'), 1))) AS place
    FROM experiments LEFT JOIN listed_payloads USING (experiment_id)
    GROUP BY experiment_id
), layers AS (
    SELECT experiment_id, place, 'parent' AS origin, parent_payload AS body
    FROM positions JOIN experiments USING (experiment_id)
    UNION ALL
    SELECT experiment_id, place, origin, body
    FROM positions JOIN listed_payloads USING (experiment_id)
    WHERE origin IN ('list', 'folder') AND entry = place % entries
)
SELECT experiment_id, place::INT AS position, pair.key AS attribute, pair.value AS value, origin
FROM (SELECT * EXCLUDE (body), unnest(map_entries(body)) AS pair FROM layers)
QUALIFY row_number() OVER (PARTITION BY experiment_id, place, pair.key
                           ORDER BY list_position(['list', 'folder', 'parent'], origin)) = 1
