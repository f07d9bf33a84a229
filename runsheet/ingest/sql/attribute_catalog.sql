WITH records AS (
    SELECT texts['lang'] AS lang, names, types, numbers AS amounts,
           count(*) OVER (PARTITION BY texts['lang']) AS total
    FROM parsed_files
    WHERE is_json AND readable
), cells AS (
    SELECT lang, total, unnest(names) AS attribute, unnest(map_values(types)) AS kind,
           unnest(map_values(amounts)) AS amount
    FROM records
)
SELECT lang, attribute,
       count(*) AS present,
       any_value(total) - present AS missing,
       count(*) FILTER (kind = 'NULL') AS nulls,
       count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested,
       count(amount) AS numbers,
       numbers > 0 AND numbers + "nulls" = present AS is_numeric
FROM cells
GROUP BY lang, attribute
