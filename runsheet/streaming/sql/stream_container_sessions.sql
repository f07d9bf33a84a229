WITH paused AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY uuid ORDER BY start_time) AS pause
    FROM runs
    WHERE version IS NOT NULL AND uuid <> '' AND start_time IS NOT NULL
)
SELECT uuid,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       count(*) AS runs,
       count(*) FILTER (newcontainer = 1) AS cold_starts,
       coalesce(sum(runtime), 0)::BIGINT AS busy_ms
FROM (SELECT *, count(*) FILTER (pause >= 300000) OVER (PARTITION BY uuid ORDER BY start_time)
                    AS spell
      FROM paused)
GROUP BY uuid, spell
