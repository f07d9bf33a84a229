WITH measured AS (
    SELECT function_name, user_runtime AS v
    FROM runs
    WHERE version IS NOT NULL AND function_name IS NOT NULL AND user_runtime IS NOT NULL
), ranges AS (
    SELECT function_name, min(v) AS least_v, max(v) - min(v) AS span,
           least_v - if(span = 0, 5e-1, 0) AS lo, greatest(span, 1) AS width
    FROM measured
    GROUP BY function_name
), filled AS (
    SELECT function_name, if(span = 0, 5, least(10 * (v - least_v) // width, 9)) AS bin,
           count(*) AS runs
    FROM measured JOIN ranges USING (function_name)
    GROUP BY ALL
)
SELECT function_name, bin::INT AS bin,
       lo + bin * width / 10 AS lower,
       lo + (bin + 1) * width / 10 AS upper,
       coalesce(filled.runs, 0) AS runs
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN filled USING (function_name, bin)
