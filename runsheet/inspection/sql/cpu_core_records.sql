SELECT probe_id, core_no,
       facts['model name'] AS cpu_type,
       facts['model'] AS cpu_model,
       facts['vendor_id'] AS vendor,
       try_cast(facts['cpu MHz'] AS DOUBLE) AS mhz,
       facts['cache size'] AS cache_size,
       flags, bugs
FROM described_cores
