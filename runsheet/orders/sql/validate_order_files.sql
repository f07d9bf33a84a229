SELECT file_name,
       count(*) FILTER (outcome = 'header') AS headers,
       count(*) FILTER (outcome = 'sale') AS sales,
       count(*) - headers - sales AS bad_lines,
       sales - count(DISTINCT order_id) FILTER (outcome = 'sale') AS repeated_orders,
       bad_lines = 0 AS accepted,
       min(line_no) FILTER (outcome NOT IN ('header', 'sale')) AS first_bad_line,
       arg_min(outcome, line_no) FILTER (outcome NOT IN ('header', 'sale')) AS first_fault
FROM order_lines
GROUP BY file_name
