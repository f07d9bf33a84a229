WITH labelled AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day,
           cpu_type || coalesce(' - Model ' || cpu_model, '') AS cpu_label
    FROM runs
    WHERE version IS NOT NULL
)
SELECT platform, function_region, day, cpu_label,
       count(*) AS runs,
       count(DISTINCT uuid) AS containers,
       count(*) / sum(count(*)) OVER (PARTITION BY platform, function_region, day) AS run_share,
       sum(runtime) / count(runtime) AS avg_runtime
FROM labelled
GROUP BY platform, function_region, day, cpu_label
