WITH placed AS (
    SELECT * REPLACE (arg_min(cpu, line_id) OVER same_host AS cpu),
           count(*) OVER same_host AS tenancy
    FROM logged_calls
    WINDOW same_host AS (PARTITION BY experiment_id, host)
)
SELECT experiment_id, cpu, tenancy, cpu || '-' || tenancy AS label,
       count(DISTINCT host) AS occurrences,
       sum(elapsed)::BIGINT AS total_time,
       round_even(sum(elapsed) / count(*), 0)::BIGINT AS avg_elapsed,
       round_even(sum(server) / count(*), 0)::BIGINT AS avg_server,
       round_even(sum(latency) / count(*), 0)::BIGINT AS avg_latency
FROM placed
GROUP BY experiment_id, cpu, tenancy
