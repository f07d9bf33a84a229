SELECT file_name, priority,
       count(*) AS orders,
       round(sum(revenue), 2)::DECIMAL(28, 2) AS revenue,
       round(sum(profit), 2)::DECIMAL(28, 2) AS profit,
       sum(processing_days)::BIGINT AS processing_days
FROM (FROM order_lines
      WHERE outcome = 'sale'
      QUALIFY row_number() OVER (PARTITION BY file_name, order_id ORDER BY line_no) = 1)
GROUP BY file_name, priority
