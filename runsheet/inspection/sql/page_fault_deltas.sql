WITH usable AS (
    SELECT probe_id, poll_no,
           arg_min(tokens[2], line_no) FILTER (tokens[1] = 'pgfault')::BIGINT AS faults,
           arg_min(tokens[2], line_no) FILTER (tokens[1] = 'pgmajfault')::BIGINT AS major
    FROM snapshot_lines
    WHERE kind = 'vmstat' AND regexp_full_match(line, 'pg(maj)?fault +[0-9]+ *')
    GROUP BY probe_id, poll_no
    HAVING faults IS NOT NULL AND major IS NOT NULL
)
SELECT probe_id,
       ['no_reading', 'one_reading', 'ok'][least(count(poll_no), 2) + 1] AS status,
       arg_min(faults, poll_no) AS page_faults,
       arg_min(major, poll_no) AS major_page_faults,
       if(status = 'ok', arg_max(faults, poll_no) - page_faults, NULL) AS page_faults_delta,
       if(status = 'ok', arg_max(major, poll_no) - major_page_faults, NULL)
           AS major_page_faults_delta
FROM probes LEFT JOIN usable USING (probe_id)
GROUP BY probe_id
