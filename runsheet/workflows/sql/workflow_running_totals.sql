WITH RECURSIVE staying AS (
    SELECT *, [experiment_id, memory_setting, iteration, thread_id, run_no] AS chain
    FROM runs
    WHERE version IS NOT NULL AND stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chain, stage ORDER BY received_at DESC, run_id DESC) = 1
), cells AS (
    SELECT run_id, chain, step,
           unnest(list_concat(['runtime', 'roundTripTime', 'latency', 'newcontainer'],
                              ['extras.' || name FOR name IN map_keys(extras)])) AS metric,
           unnest(list_concat(
               [runtime, round_trip_time, round_trip_time - runtime, newcontainer]::VARCHAR[],
               map_values(extras))) AS content
    FROM (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY stage) AS step FROM staying)
), measured AS (
    SELECT run_id, chain, step, metric,
           (trunc(exact) + round_even(100 * (exact % 1), 0)::BIGINT * 0.01)::DECIMAL(24, 2) AS value
    FROM (SELECT *, try_cast(content AS DECIMAL(33, 15)) AS exact FROM cells)
    WHERE regexp_full_match(content, '-?[0-9]{1,18}(\.[0-9]+)?')
), totals AS (
    SELECT m.*, m.value::DECIMAL(28, 2) AS running_total
    FROM measured m
    ANTI JOIN measured p ON (p.chain, p.metric, p.step) = (m.chain, m.metric, m.step - 1)
    UNION ALL
    SELECT m.*, running_total + m.value
    FROM totals p JOIN measured m ON (p.chain, p.metric, p.step) = (m.chain, m.metric, m.step - 1)
)
SELECT run_id, metric, value, running_total FROM totals
