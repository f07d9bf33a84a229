-- The readable payloads of each experiment and origin, numbered from 0.
SELECT *,
       row_number() OVER (PARTITION BY experiment_id, origin ORDER BY payload_id) - 1 AS entry,
       count(*) OVER (PARTITION BY experiment_id, origin) AS entries
FROM payloads
WHERE body IS NOT NULL
