-- Each container and host in the call log, and whether the session before saved it.
SELECT *, EXISTS (FROM saved_keys s
                  WHERE (s.experiment_id, s.kind) = (k.experiment_id, k.kind)
                    AND replace(saved_key, '"', '') = k.key) AS recycled
FROM (SELECT experiment_id, kind, key, count(*) AS uses
      FROM (SELECT experiment_id, unnest(['container', 'host']) AS kind, unnest([uuid, host]) AS key
            FROM logged_calls)
      GROUP BY ALL) k
