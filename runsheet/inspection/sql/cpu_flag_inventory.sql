SELECT facts['model name'] AS cpu_type, facts['model'] AS cpu_model, flag,
       count(*) AS cores,
       count(DISTINCT probe_id) AS probes
FROM (SELECT *, unnest(list_distinct(flags)) AS flag FROM described_cores)
GROUP BY ALL
