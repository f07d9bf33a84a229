SELECT experiment_id, name, file_id, folder, texts['uuid'] AS uuid, count(*) OVER rivals AS copies
FROM (SELECT *, split(file_name, '/')[-1] AS name FROM parsed_files)
WHERE is_json AND readable
WINDOW rivals AS (PARTITION BY experiment_id, name)
QUALIFY row_number() OVER (rivals ORDER BY modified_at DESC, file_id DESC) = 1
