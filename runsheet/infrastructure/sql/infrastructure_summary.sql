WITH loads AS (
    SELECT *, round_even(1000 * sum(uses) OVER kinds / count(*) OVER kinds, 0)::BIGINT * 0.001 AS m
    FROM session_keys
    WINDOW kinds AS (PARTITION BY experiment_id, kind)
), per_kind AS (
    SELECT experiment_id, kind, m, count(*) AS n, count(*) FILTER (recycled) AS reused,
           round_even(sum(1000000 * (uses - m) * (uses - m)) / (1000 * n), 0)::BIGINT * 0.001
               AS spread
    FROM loads
    GROUP BY experiment_id, kind, m
), times AS (
    SELECT experiment_id, count(*) AS calls, sum(is_new)::BIGINT AS new_containers,
           round_even(sum(elapsed) / calls, 0)::BIGINT AS avg_elapsed,
           round_even(sum(server) / calls, 0)::BIGINT AS avg_server,
           round_even(sum(latency) / calls, 0)::BIGINT AS avg_latency,
           round_even(sum(server) * 1667 * 3008 / 1e10, 0)::BIGINT * 0.0001 AS total_cost
    FROM logged_calls
    GROUP BY experiment_id
)
SELECT experiment_id, calls, c.n AS containers, new_containers, c.reused AS recycled_containers,
       h.n AS hosts, h.reused AS recycled_hosts, avg_elapsed, avg_server, avg_latency,
       c.m AS runs_per_container, c.spread AS container_spread,
       h.m AS runs_per_host, h.spread AS host_spread, total_cost
FROM times
JOIN (FROM per_kind WHERE kind = 'container') c USING (experiment_id)
JOIN (FROM per_kind WHERE kind = 'host') h USING (experiment_id)
