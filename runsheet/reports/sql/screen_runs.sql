SELECT run_id, false AS no_version, invalidated, duplicate_container,
       NOT (invalidated OR duplicate_container) AS kept
FROM judged_runs
UNION ALL
SELECT run_id, true, false, false, false FROM runs WHERE version IS NULL
