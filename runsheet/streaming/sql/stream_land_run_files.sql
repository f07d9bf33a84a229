SELECT file_id, experiment_id,
       make_timestamp(epoch_us(modified_at))::DATE AS day,
       texts['lang'] AS lang,
       texts['uuid'] AS uuid,
       texts['functionName'] AS function_name,
       trunc(numbers['startTime'])::BIGINT AS start_time,
       trunc(numbers['runtime'])::BIGINT AS runtime
FROM parsed_files
WHERE source = 'bucket' AND is_json AND texts['version'] IS NOT NULL
