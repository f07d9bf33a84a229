SELECT probe_id, poll_no,
       taken_time - lag(taken_time) OVER series AS elapsed_ms,
       (ticks[1] - lag(ticks[1]) OVER series) * 1000 / rate AS user_ms,
       (ticks[3] - lag(ticks[3]) OVER series) * 1000 / rate AS kernel_ms,
       (ticks[4] - lag(ticks[4]) OVER series) * 1000 / rate AS idle_ms,
       (ticks[8] - lag(ticks[8]) OVER series) * 1000 / rate AS steal_ms,
       if(elapsed_ms > 0, (user_ms + kernel_ms) / elapsed_ms, NULL) AS busy_cpus
FROM machine_polls
WINDOW series AS (PARTITION BY probe_id ORDER BY poll_no)
QUALIFY elapsed_ms IS NOT NULL
