WITH lines AS (
    SELECT *, split(line, ',') AS cells,
           first(cells) OVER (PARTITION BY report_id, section ORDER BY line_no) AS headings
    FROM report_section_lines
)
SELECT report_id, section, line_no - 1 AS row_no, column_no,
       headings[column_no] AS heading,
       nullif(cells[column_no], '-999999999999') AS value,
       len(cells) = len(headings) AS whole_line
FROM (SELECT *, generate_subscripts(cells, 1)::INT AS column_no FROM lines WHERE line_no > 1)
