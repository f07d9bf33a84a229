SELECT payload_id,
       if(is_count, 2 * try_cast(body['calcs'] AS BIGINT), NULL) AS doubled,
       if(is_count, body['name'], NULL) AS name,
       if(is_count, NULL, 'no calcs') AS standard_output,
       if(is_count, '', 'bad input') AS error_output
FROM (SELECT *, regexp_full_match(body['calcs'], '[0-9]{1,9}') AS is_count FROM payloads)
WHERE body IS NOT NULL
