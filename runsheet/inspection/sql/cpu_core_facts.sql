SELECT probe_id,
       if(facts['model name'] IS NULL, 'arm64', 'x86') AS architecture,
       facts['model name'] AS cpu_type,
       if(architecture = 'x86', facts['model'],
          first(facts['Model']) OVER (PARTITION BY probe_id ORDER BY core_no DESC)) AS cpu_model,
       processors AS cpu_cores,
       len(flags)::INT AS flag_count,
       len(bugs)::INT AS bug_count
FROM described_cores
QUALIFY core_no = 0
