WITH unwrapped AS (
    SELECT DISTINCT call_id, experiment_id, round_trip_time,
           CASE WHEN client = 'aws_cli' AND contains(body, '}{') THEN left(body, instr(body, '}{'))
                WHEN client = 'google_cli' THEN regexp_extract(body, '(?s)''(.*)''', 1)
                ELSE body END AS reply
    FROM responses
), judged AS (
    SELECT *,
           if(json_valid(reply) AND regexp_matches(reply, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(reply, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ), reply, NULL) AS document,
           if((document ->> 'version') IS NOT NULL, document, NULL) AS record
    FROM unwrapped
)
SELECT call_id,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN record IS NULL THEN 'no_version'
            ELSE 'ok' END AS status,
       record ->> 'lang' AS lang,
       record ->> 'uuid' AS uuid,
       CASE WHEN json_type(record, 'runtime') = 'DOUBLE'
              OR regexp_full_match(record ->> 'runtime', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(trunc(try_cast(record ->> 'runtime' AS DECIMAL(38, 18))) AS BIGINT)
       END AS runtime,
       (round_trip_time - runtime)::DECIMAL(22, 2) AS latency,
       (record ->> 'cpuType') || coalesce(' - Model ' || (record ->> 'cpuModel'), '') AS cpu_type,
       if(record IS NOT NULL AND (record ->> 'platform') IS NULL, endpoint, NULL) AS endpoint
FROM judged LEFT JOIN experiments USING (experiment_id)
