-- The calls of one iteration, with the payloads dealt in list order.
WITH sized AS (
    SELECT experiment_id, parent_payload,
           coalesce(threads, 10) AS threads,
           coalesce(total_runs, 10) // coalesce(threads, 10) AS per_thread,
           (SELECT max(entries) FROM listed_payloads p
            WHERE p.experiment_id = e.experiment_id AND origin = 'list') AS entries
    FROM experiments e
    WHERE coalesce(threads, 10) BETWEEN 1 AND coalesce(total_runs, 10)
), seats AS (
    SELECT *, unnest(range(threads * per_thread)) AS k FROM sized
)
SELECT s.experiment_id,
       (k // per_thread)::INT AS thread_id,
       (k % per_thread)::INT AS run_no,
       payload_id,
       if(map_contains(body, 'calcs'), body['calcs'], parent_payload['calcs']) AS calcs
FROM seats s
LEFT JOIN (FROM listed_payloads WHERE origin = 'list') p
       ON p.experiment_id = s.experiment_id AND entry = k % s.entries
