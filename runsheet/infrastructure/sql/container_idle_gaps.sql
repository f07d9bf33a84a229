WITH invocations AS (
    SELECT *
    FROM runs
    WHERE version IS NOT NULL AND uuid <> '' AND start_time <= end_time
    QUALIFY run_id = min(run_id) OVER (PARTITION BY uuid, start_time)
), reused AS (
    SELECT *, greatest(start_time - lag(end_time) OVER life, 0) AS gap
    FROM invocations
    WINDOW life AS (PARTITION BY uuid ORDER BY start_time)
    QUALIFY row_number() OVER life > 1
)
SELECT platform, gap // 60000 AS idle_minutes,
       count(*) AS reuses,
       count(DISTINCT uuid) AS containers,
       max(gap) AS max_gap_ms,
       sum(round_trip_time - runtime)::DOUBLE / count(round_trip_time - runtime) AS avg_latency
FROM reused
GROUP BY ALL
