SELECT file_id,
       texts['lang'] AS lang,
       coalesce(texts['uuid'], texts['containerID']) AS container,
       try_cast(trunc(n['newcontainer']) AS INT) AS newcontainer,
       try_cast(trunc(n['functionMemory']) AS INT) AS function_memory,
       trunc(n['totalMemory'])::BIGINT AS total_memory,
       trunc(coalesce(n['bootTime'], n['vmuptime']))::BIGINT AS boot_time,
       trunc(n['startTime'])::BIGINT AS start_time,
       n['runtime']::DOUBLE AS runtime,
       if(lang = 'python', n['cpuUserDelta'], 10 * n['cpuUsrDelta'])::DOUBLE AS cpu_user_ms,
       if(lang = 'python', n['cpuKernelDelta'], 10 * n['cpuKrnDelta'])::DOUBLE AS cpu_kernel_ms,
       if(lang = 'python', n['cpuIOWaitDelta'], 10 * n['cpuIowaitDelta'])::DOUBLE AS cpu_iowait_ms,
       if(lang = 'python', n['cpuStealDelta'], 10 * n['vmcpustealDelta'])::DOUBLE AS cpu_steal_ms,
       trunc(coalesce(n['contextSwitchesDelta'], n['contextSwitchDelta']))::BIGINT
           AS context_switches
FROM (SELECT *, numbers AS n FROM parsed_files)
WHERE is_json AND texts['version'] IS NOT NULL
