WITH pieces AS (
    SELECT function_name, start_time, mark,
           greatest(start_time, mark) AS low, least(end_time, mark + 60000) AS high
    FROM (SELECT *,
                 unnest(range(floor(start_time / 60000)::BIGINT * 60000, end_time, 60000)) AS mark
          FROM runs
          WHERE version IS NOT NULL AND function_name IS NOT NULL
            AND end_time - start_time BETWEEN 1 AND 900000)
), crowds AS (
    SELECT function_name, mark, instant, count(*) AS active
    FROM (SELECT DISTINCT function_name, mark, low AS instant FROM pieces)
    JOIN pieces USING (function_name, mark)
    WHERE low <= instant AND instant < high
    GROUP BY ALL
)
SELECT function_name, to_timestamp(mark // 1000) AS minute,
       count(*) FILTER (start_time >= mark) AS starts,
       sum(high - low)::BIGINT AS busy_ms,
       peak
FROM pieces
JOIN (SELECT function_name, mark, max(active) AS peak FROM crowds GROUP BY ALL)
     USING (function_name, mark)
GROUP BY function_name, mark, peak
