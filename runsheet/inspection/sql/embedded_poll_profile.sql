WITH series AS (
    SELECT file_id, [
               reading::DOUBLE[] FOR reading IN [
                   json_extract(poll, ['$.time', '$.cpuTotal.cpuUser', '$.cpuTotal.cpuKernel',
                                       '$.cpuTotal.cpuIdle'])
                   FOR poll IN json_extract(document, '$.cpuPolls[*]')]
               IF len([1 FOR x IN reading IF json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) = 4
           ] AS p
    FROM parsed_files
    WHERE is_json AND types['cpuPolls'] = 'ARRAY' AND json_array_length(document, '$.cpuPolls') > 0
)
SELECT file_id,
       len(p)::INT AS polls,
       if(polls > 1, trunc(p[-1][1] - p[1][1]), NULL)::BIGINT AS span_ms,
       if(polls > 1, p[-1][2] - p[1][2], NULL) AS user_delta,
       if(polls > 1, p[-1][3] - p[1][3], NULL) AS kernel_delta,
       if(polls > 1, p[-1][4] - p[1][4], NULL) AS idle_delta,
       list_max([((p[i + 1][2] + p[i + 1][3]) - (p[i][2] + p[i][3])) / (p[i + 1][1] - p[i][1])
                 FOR i IN range(1, len(p)) IF p[i + 1][1] > p[i][1]]) AS peak_busy_cpus
FROM series
