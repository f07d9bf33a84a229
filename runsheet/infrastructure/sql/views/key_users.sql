-- Which experiments ran on each container and host.
SELECT DISTINCT *
FROM (SELECT experiment_id, unnest(['container', 'host']) AS kind, unnest([uuid, vm_id]) AS key
      FROM runs
      WHERE version IS NOT NULL)
WHERE key <> ''
