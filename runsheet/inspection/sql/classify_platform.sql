WITH host_files AS (
    SELECT probe_id,
           first(text ORDER BY poll_no) FILTER (kind = 'cgroup') AS cgroup,
           first(text ORDER BY poll_no) FILTER (kind = 'hypervisor') AS hypervisor
    FROM proc_snapshots
    GROUP BY probe_id
), described AS (
    SELECT probe_id, CASE
        WHEN env['AWS_LAMBDA_LOG_STREAM_NAME'] IS NOT NULL THEN
            ['AWS Lambda', env['AWS_LAMBDA_FUNCTION_NAME'], env['AWS_LAMBDA_FUNCTION_MEMORY_SIZE'],
             env['AWS_REGION'], env['AWS_LAMBDA_LOG_STREAM_NAME'],
             nullif(regexp_extract(cgroup, '(?s)sandbox-root-(.{6})', 1), '')]
        WHEN env['X_GOOGLE_FUNCTION_NAME'] IS NOT NULL THEN
            ['Google Cloud Functions', env['X_GOOGLE_FUNCTION_NAME'],
             env['X_GOOGLE_FUNCTION_MEMORY_MB'], env['X_GOOGLE_FUNCTION_REGION']]
        WHEN env['__OW_ACTION_NAME'] IS NOT NULL THEN
            ['IBM Cloud Functions', env['__OW_ACTION_NAME'], NULL, env['__OW_API_HOST'], NULL,
             regexp_replace(hypervisor, '^\s+|\s+$', '', 'g')]
        WHEN env['CONTAINER_NAME'] IS NOT NULL THEN
            ['Azure Functions', env['WEBSITE_SITE_NAME'], NULL, env['Location'],
             env['CONTAINER_NAME']]
        WHEN env['KUBERNETES_SERVICE_PORT_HTTPS'] IS NOT NULL AND lang = 'python' THEN
            ['OpenFaaS EKS']
        ELSE ['Unknown Platform'] END AS found
    FROM probes LEFT JOIN host_files USING (probe_id)
)
SELECT probe_id, found[1] AS platform, found[2] AS function_name, found[3] AS function_memory,
       found[4] AS function_region, found[5] AS container_id, found[6] AS vm_id
FROM described
