WITH cells AS (
    SELECT function_name, function_runs, unnest(map_keys(extras)) AS attribute,
           unnest(map_values(extras)) AS content
    FROM (SELECT *, count(*) OVER (PARTITION BY function_name) AS function_runs
          FROM runs WHERE version IS NOT NULL)
), measured AS (
    SELECT *,
           if(regexp_full_match(content, '-?[0-9]{1,18}(\.[0-9]+)?'), content, NULL)
               ::DECIMAL(30, 12) AS exact,
           trunc(exact) + round_even(1000000 * (exact % 1), 0)::BIGINT * 0.000001 AS number
    FROM cells
    WHERE content IS NOT NULL
)
SELECT function_name, attribute,
       count(*) AS present,
       count(DISTINCT content) AS distinct_values,
       count(number) AS numbers,
       sum(number)::DECIMAL(38, 6) AS total,
       min(number)::DECIMAL(26, 6) AS minimum,
       max(number)::DECIMAL(26, 6) AS maximum,
       (trunc(total)::HUGEINT // function_runs
        + round_even(100 * (total % function_runs) / function_runs, 0)::BIGINT * 0.01
       )::DECIMAL(24, 2) AS average
FROM measured
GROUP BY function_name, attribute, function_runs
