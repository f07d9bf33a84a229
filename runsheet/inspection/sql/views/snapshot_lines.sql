-- The lines of each distinct snapshot, as tokens and as a key and value around the first colon.
SELECT *,
       [token FOR token IN split(line, ' ') IF token <> ''] AS tokens,
       if(contains(line, ':'), regexp_extract(line, '^\s*([^:]*?)\s*:', 1), NULL) AS key,
       regexp_extract(line, ':\s*(.*?)\s*$', 1) AS value
FROM (SELECT probe_id, kind, poll_no, taken_time,
             generate_subscripts(split(text, chr(10)), 1) AS line_no,
             unnest(split(text, chr(10))) AS line
      FROM (SELECT DISTINCT * FROM proc_snapshots))
