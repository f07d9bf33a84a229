WITH means AS (
    SELECT coalesce(array_to_string(function_names, '>'), '') AS workflow, function_memory, stage,
           lang, sum(runtime) / count(*) AS mean
    FROM runs JOIN experiments USING (experiment_id)
    WHERE version IS NOT NULL AND newcontainer = 0 AND runtime > 0
      AND stage IS NOT NULL AND lang IS NOT NULL AND function_memory IS NOT NULL
    GROUP BY ALL
), mixes AS (
    SELECT workflow, function_memory, count(*)::INT AS stages, list(lang ORDER BY stage) AS mix,
           sum(mean ORDER BY stage) AS mix_runtime
    FROM (FROM means QUALIFY row_number() OVER (PARTITION BY workflow, function_memory, stage
                                                ORDER BY mean, lang) = 1)
    GROUP BY ALL
), singles AS (
    SELECT workflow, function_memory, count(*)::INT AS stages, lang AS best_single,
           sum(mean ORDER BY stage) AS single_runtime
    FROM means
    GROUP BY ALL
)
SELECT *
FROM mixes LEFT JOIN singles USING (workflow, function_memory, stages)
QUALIFY row_number() OVER (PARTITION BY workflow, function_memory
                           ORDER BY single_runtime, best_single) = 1
