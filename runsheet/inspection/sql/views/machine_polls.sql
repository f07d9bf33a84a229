-- The usable CPU polls, with the whole machine's counters and the probe's tick rate.
SELECT probe_id, poll_no, taken_time, tokens[2:9]::BIGINT[] AS ticks,
       if(clk_tck > 0, clk_tck, 100) AS rate
FROM snapshot_lines LEFT JOIN probes USING (probe_id)
WHERE kind = 'stat' AND line_no = 1 AND regexp_full_match(line, ' *cpu( +-?[0-9]+){8,} *')
