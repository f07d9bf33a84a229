WITH spans AS (
    SELECT probe_id, end_time - start_time AS runtime,
           unnest(list_concat(['runtime', 'frameworkRuntime', 'userRuntime',
                               'frameworkRuntimeDeltas'],
                              ['mark.' || name FOR name IN map_keys(marks)])) AS span,
           unnest(list_concat([runtime, inspected_time - start_time,
                               work_done_time - inspected_time, end_time - work_done_time],
                              [moment - start_time FOR moment IN map_values(marks)])) AS ms
    FROM probes
)
SELECT probe_id, span, ms, if(runtime > 0, ms / runtime, NULL) AS share
FROM spans
WHERE ms IS NOT NULL
