SELECT experiment_id, cpu,
       count(*) AS uses,
       sum(elapsed)::BIGINT AS total_time,
       round_even(sum(elapsed) / uses, 0)::BIGINT AS avg_elapsed,
       round_even(sum(server) / uses, 0)::BIGINT AS avg_server,
       round_even(sum(latency) / uses, 0)::BIGINT AS avg_latency
FROM (SELECT * REPLACE (replace(cpu, ' ', '_') AS cpu) FROM logged_calls)
GROUP BY experiment_id, cpu
