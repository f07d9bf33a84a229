SELECT order_id, file_name, line_no, country, ship_date,
       round(revenue, 2)::DECIMAL(18, 2) AS revenue,
       gross_margin,
       count(DISTINCT file_name) OVER (PARTITION BY order_id) AS files
FROM order_lines
WHERE outcome = 'sale'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at, file_name, line_no) = 1
