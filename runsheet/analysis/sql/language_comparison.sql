WITH means AS (
    SELECT function_name, function_memory, newcontainer, lang,
           count(*) AS runs, sum(runtime) / count(*) AS avg_runtime
    FROM runs
    WHERE version IS NOT NULL AND runtime > 0 AND newcontainer IN (0, 1)
      AND function_name IS NOT NULL AND function_memory IS NOT NULL AND lang IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (contest ORDER BY avg_runtime, lang))::INT AS rank,
       avg_runtime / min(avg_runtime) OVER contest AS slowdown
FROM means
WINDOW contest AS (PARTITION BY function_name, function_memory, newcontainer)
QUALIFY count(*) OVER contest > 1
