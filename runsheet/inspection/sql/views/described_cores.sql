-- The complete core records in the first CPU description of each probe.
WITH entries AS (
    SELECT *, key IN ('power management', 'CPU revision') AS closes,
           count(*) FILTER (key = 'processor') OVER (PARTITION BY probe_id) AS processors,
           count(*) FILTER (closes) OVER (PARTITION BY probe_id ORDER BY line_no) - closes::INT
               AS core_no
    FROM snapshot_lines
    JOIN (SELECT probe_id, kind, min(poll_no) AS poll_no FROM proc_snapshots GROUP BY ALL)
         USING (probe_id, kind, poll_no)
    WHERE kind = 'cpuinfo' AND key IS NOT NULL
), latest AS (
    FROM entries QUALIFY line_no = max(line_no) OVER (PARTITION BY probe_id, core_no, key)
)
SELECT probe_id, core_no::INT AS core_no, processors::INT AS processors,
       map(list(key), list(value)) AS facts,
       regexp_extract_all(coalesce(facts['flags'], facts['Features'], ''), '[^ ]+') AS flags,
       regexp_extract_all(coalesce(facts['bugs'], ''), '[^ ]+') AS bugs
FROM latest
GROUP BY probe_id, core_no, processors
HAVING bool_or(closes)
