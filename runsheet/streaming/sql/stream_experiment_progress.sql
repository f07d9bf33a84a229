SELECT experiment_id, memory_setting, iteration,
       count(version) AS finished,
       count(*) - finished AS failed,
       any_value(coalesce(total_runs, 10) * len(function_names)) AS expected,
       if(expected > 0, round_even(100 * finished / expected, 0), NULL)::BIGINT AS percent,
       max(received_at) AS last_received
FROM runs LEFT JOIN experiments USING (experiment_id)
GROUP BY experiment_id, memory_setting, iteration
