WITH tagged AS (
    SELECT file_id, split(folder, '/') AS pieces,
           map_concat(texts, coalesce(tags, MAP {})) AS t,
           map_concat(numbers, coalesce(map(map_keys(tags), [
               if(regexp_full_match(tag, '-?[0-9]+(\.[0-9]+)?'), tag, NULL)::DECIMAL(34, 15)
               FOR tag IN map_values(tags)]), MAP {})) AS n
    FROM parsed_files LEFT JOIN experiments USING (experiment_id)
    WHERE source = 'notebook' AND readable
)
SELECT file_id,
       pieces[2] AS function_name,
       pieces[4] AS experiment_name,
       t['lang'] AS lang,
       t['functionRegion'] AS function_region,
       t['team'] AS team,
       (round_even(100 * n['runtime'], 0)::BIGINT * 0.01)::DECIMAL(22, 2) AS runtime,
       (round_even(100 * trip, 0)::BIGINT * 0.01)::DECIMAL(22, 2) AS round_trip_time,
       (round_even(100 * (trip - inside), 0)::BIGINT * 0.01)::DECIMAL(22, 2) AS latency
FROM (SELECT *,
             coalesce(n['roundTripTime'], (n['callEndTime'] - n['callStartTime']) * 1000) AS trip,
             if(n['roundTripTime'] IS NULL, n['runtime'], n['runtime'] - n['runtime'] % 1) AS inside
      FROM tagged)
