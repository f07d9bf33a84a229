WITH means AS (
    SELECT experiment_id, round_even(1000 * count(*) / count(DISTINCT uuid), 0)::BIGINT * 0.001 AS m
    FROM logged_calls
    GROUP BY experiment_id
)
SELECT experiment_id, uuid,
       arg_min(host, line_id) AS host,
       arg_min(cpu, line_id) AS cpu,
       count(*) AS uses,
       sum(elapsed)::BIGINT AS total_time,
       round_even(sum(elapsed) / uses, 0)::BIGINT AS avg_elapsed,
       round_even(sum(server) / uses, 0)::BIGINT AS avg_server,
       round_even(sum(latency) / uses, 0)::BIGINT AS avg_latency,
       ((uses - m) * (uses - m))::DECIMAL(32, 6) AS deviation_sq
FROM logged_calls JOIN means USING (experiment_id)
GROUP BY experiment_id, uuid, m
