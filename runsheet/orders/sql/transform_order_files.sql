SELECT file_name, order_id, region, country, priority, order_date, ship_date, units,
       round(revenue, 2)::DECIMAL(18, 2) AS revenue,
       round(profit, 2)::DECIMAL(18, 2) AS profit,
       processing_days, gross_margin,
       if(contains(file_name, '.'), regexp_replace(file_name, '(\.[^.]*)$', '-et\1'),
          file_name || '-et') AS output_file
FROM order_lines
WHERE outcome = 'sale'
QUALIFY row_number() OVER (PARTITION BY file_name, order_id ORDER BY line_no) = 1
