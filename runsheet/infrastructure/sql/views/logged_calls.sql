-- The lines of the call log that are calls, cut into their fields.
SELECT line_id, experiment_id, f[1] AS uuid, f[2]::BIGINT AS elapsed, f[3]::BIGINT AS server,
       f[4]::BIGINT AS latency, f[5]::BIGINT AS boot, f[6]::BIGINT AS is_new, f[7] AS cpu,
       f[8] AS host
FROM (SELECT *, split(replace(line, '"', ''), ',') AS f
      FROM call_log
      WHERE regexp_full_match(replace(line, '"', ''), '[^,]*(,-?[0-9]+){5},[^,]*,[^,]*'))
