WITH ends AS (
    SELECT probe_id, rate, min(poll_no) AS poll_no, arg_min(ticks, poll_no) AS opening,
           if(count(*) > 1, arg_max(ticks, poll_no), NULL) AS closing
    FROM machine_polls
    GROUP BY probe_id, rate
), boots AS (
    SELECT probe_id, poll_no, try_cast(first(tokens[2] ORDER BY line_no) AS BIGINT) AS boot_time
    FROM snapshot_lines
    WHERE kind = 'stat' AND tokens[1] = 'btime'
    GROUP BY ALL
), machines AS (
    SELECT probe_id,
           arg_min(kb, line_no) FILTER (kind = 'meminfo' AND key = 'MemTotal') AS total_memory,
           arg_min(kb, line_no) FILTER (kind = 'meminfo' AND key = 'MemFree') AS free_memory,
           nullif(count(*) FILTER (kind = 'cpuinfo' AND key = 'processor'), 0)::INT AS cpu_cores,
           arg_min(value, line_no) FILTER (kind = 'cpuinfo' AND key = 'model name') AS cpu_type
    FROM (SELECT *, try_cast(regexp_extract(value, '^([0-9]+)\s*kB$', 1) AS BIGINT) AS kb
          FROM snapshot_lines)
    JOIN (SELECT probe_id, kind, min(poll_no) AS poll_no FROM proc_snapshots GROUP BY ALL)
         USING (probe_id, kind, poll_no)
    GROUP BY probe_id
)
SELECT probe_id,
       end_time - start_time AS runtime,
       (closing[1] - opening[1]) * 1000 / rate AS cpu_user_delta,
       (closing[3] - opening[3]) * 1000 / rate AS cpu_kernel_delta,
       (closing[4] - opening[4]) * 1000 / rate AS cpu_idle_delta,
       closing IS NULL AS cpu_error,
       boot_time, total_memory, free_memory, cpu_cores, cpu_type
FROM probes
LEFT JOIN ends USING (probe_id)
LEFT JOIN boots USING (probe_id, poll_no)
LEFT JOIN machines USING (probe_id)
