-- The CSV lines of the last section of each name in each stored report.
WITH chunks AS (
    SELECT report_id, split(unnest(pieces), chr(10)) AS lines,
           generate_subscripts(pieces, 1) AS place
    FROM (SELECT report_id, split(replace(body, chr(13) || chr(10), chr(10)), repeat(chr(10), 2))
                                AS pieces
          FROM reports)
), sections AS (
    SELECT report_id, replace(lines[1], ':', '') AS section,
           [line FOR line IN lines[2:] IF contains(line, ',')] AS csv
    FROM chunks
    WHERE len(lines) > 1
    QUALIFY place = max(place) OVER (PARTITION BY report_id, section)
)
SELECT report_id, section, generate_subscripts(csv, 1)::INT AS line_no, unnest(csv) AS line
FROM sections
