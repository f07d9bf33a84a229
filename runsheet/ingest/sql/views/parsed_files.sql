-- Result files with the JSON types, texts and numbers of their attributes. DuckDB tolerates
-- trailing commas and NaN, so those are ruled out by pattern.
WITH documents AS (
    SELECT *,
           coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ), false) AS readable,
           if(readable, body, NULL) AS document
    FROM run_files
), members AS (
    SELECT *,
           json_keys(document) AS names,
           json_type(document, '$.*') AS kinds,
           json_extract_string(document, '$.*') AS contents
    FROM documents
)
SELECT * EXCLUDE (kinds, contents),
       ends_with(file_name, '.json') AS is_json,
       NOT contains(file_name, '/') AS is_top_level,
       map(names, kinds) AS types,
       map(names, contents) AS texts,
       map(names, list_transform(contents, lambda content, i: CASE
           WHEN kinds[i] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')
           THEN try_cast(content AS DECIMAL(34, 15)) END)) AS numbers
FROM members
