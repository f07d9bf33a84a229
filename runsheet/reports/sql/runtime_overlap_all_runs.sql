WITH timed AS (
    SELECT run_id, start_time, end_time,
           least(start_time, end_time) AS low, greatest(start_time, end_time) AS high
    FROM runs
    WHERE version IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT a.run_id,
       coalesce(sum(greatest(least(b.end_time, a.end_time), a.start_time)
                    - greatest(least(b.start_time, a.end_time), a.start_time))
                FILTER (b.run_id <> a.run_id), 0)::BIGINT AS overlap_ms,
       round_even(100 * overlap_ms / greatest(a.end_time - a.start_time, 1), 0)::BIGINT * 0.01
           AS runtime_overlap
FROM timed a LEFT JOIN timed b ON b.low < a.end_time AND b.high > a.start_time
GROUP BY a.run_id, a.start_time, a.end_time
