SELECT function_name,
       to_timestamp(floor(micros / 3600000000) * 3600) AS hour,
       count(*) AS runs,
       count(*) FILTER (newcontainer = 1) AS cold_starts,
       count(*) FILTER (epoch_us(received_at) - micros > 600000000) AS late_runs,
       max(runtime) AS max_runtime,
       sum(round_trip_time - runtime)::DOUBLE / count(round_trip_time - runtime) AS avg_latency
FROM (SELECT *, coalesce(start_time * 1000, epoch_us(received_at)) AS micros FROM runs)
WHERE version IS NOT NULL AND function_name IS NOT NULL
GROUP BY function_name, hour
