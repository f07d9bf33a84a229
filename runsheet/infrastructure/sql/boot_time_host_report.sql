WITH placed AS (
    SELECT * REPLACE (boot::VARCHAR AS host),
           line_id = min(line_id) OVER (PARTITION BY experiment_id, uuid) AS opens_container
    FROM logged_calls
), means AS (
    SELECT experiment_id, round_even(1000 * count(*) / count(DISTINCT host), 0)::BIGINT * 0.001 AS m
    FROM placed
    GROUP BY experiment_id
)
SELECT experiment_id, host,
       arg_min(cpu, line_id) AS cpu,
       1743379200 - arg_min(boot, line_id) AS uptime,
       count(*) AS uses,
       count(*) FILTER (opens_container) AS containers,
       sum(elapsed)::BIGINT AS total_time,
       round_even(sum(elapsed) / uses, 0)::BIGINT AS avg_elapsed,
       round_even(sum(server) / uses, 0)::BIGINT AS avg_server,
       round_even(sum(latency) / uses, 0)::BIGINT AS avg_latency,
       ((uses - m) * (uses - m))::DECIMAL(32, 6) AS deviation_sq
FROM placed JOIN means USING (experiment_id)
GROUP BY experiment_id, host, m
