WITH judged AS (
    SELECT file_id, experiment_id, body, len(names)::INT AS attributes,
           CASE WHEN NOT is_top_level THEN 'nested'
                WHEN NOT is_json THEN 'other_type'
                WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN NOT readable THEN 'unreadable'
                WHEN texts['version'] IS NULL THEN 'no_version'
                WHEN numbers['runtime'] IS NULL THEN 'bad_runtime'
                WHEN numbers['endTime'] < numbers['startTime'] THEN 'bad_times'
                ELSE 'ok' END AS status
    FROM parsed_files
)
SELECT file_id, status, attributes,
       if(status = 'ok', nullif(min(file_id) OVER copies, file_id), NULL) AS copy_of
FROM judged
WINDOW copies AS (PARTITION BY experiment_id, status, body)
