"""Brute-force DuckDB reference SQL giving the expected results of some corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER}), {_WORD}) AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order) AS shingle
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER in_order IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           least(greatest(0.005 * count(*) OVER (PARTITION BY source), 5), 1000) AS line_limit
    FROM documents
), lines AS (
    SELECT * FROM (
        SELECT doc_id, source, line_limit, unnest(string_split(body, chr(10))) AS line FROM texts
    ) WHERE regexp_matches(line, {_WORD})
), counted AS (
    SELECT doc_id, line, line_limit < count(DISTINCT doc_id) OVER (
        PARTITION BY source, regexp_replace(
            lower(trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')), '[0-9]+', '0', 'g'
        )
    ) AS boilerplate
    FROM lines
), line_facts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (boilerplate) AS lost, sum(length(line)) FILTER (boilerplate) AS chars
    FROM counted GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM (
            SELECT * FROM windows WHERE len(five) = 5
            QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
        )
    ) GROUP BY doc_id
), measured AS (
    SELECT *, length(body) - chars AS chars_left,
           coalesce(chars_left < 40 OR 100 * chars_left < 20 * length(body), false) AS depleted
    FROM texts LEFT JOIN line_facts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, coalesce(lost, 0) AS n_boilerplate_lines,
       coalesce(chars, 0)::BIGINT AS boilerplate_chars, depleted
FROM measured
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER}
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *,
           length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), {_PLAIN_WORD}) AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(translate(text, {_LOWER}), {_PLAIN_WORD}) AS words,
           least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, words[place : place + size - 1] AS wanted
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
), stretches AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS covered
    FROM (
        SELECT doc_id, place, ahead[:size] AS wanted
        FROM stretches, (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (wanted)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT covered) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
