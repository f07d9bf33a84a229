-- The lines of the order files with their fields and their outcome: header, sale or first fault.
WITH fields AS (
    SELECT *, split(line, ',') AS f,
           [if(regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND day NOT LIKE '%/0000',
               try_strptime(day, '%m/%d/%Y')::DATE, NULL) FOR day IN [f[6], f[8]]] AS days,
           [if(regexp_full_match(n, '-?[0-9]+'), try_cast(n AS BIGINT), NULL)
            FOR n IN [f[7], f[9]]] AS counts,
           [if(regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?'), try_cast(n AS DECIMAL(26, 10)), NULL)
            FOR n IN f[10:14]] AS amounts
    FROM order_csv_lines
)
SELECT file_name, line_no, uploaded_at, f[1] AS region, f[2] AS country,
       coalesce(MAP {'L': 'Low', 'M': 'Medium', 'H': 'High', 'C': 'Critical'}[f[5]], '')
           AS priority,
       days[1] AS order_date, days[2] AS ship_date, counts[1] AS order_id, counts[2] AS units,
       amounts[3] AS revenue, amounts[5] AS profit,
       (ship_date - order_date)::INT AS processing_days,
       (sign(profit) * sign(revenue)
        * (((200 * abs(profit) + abs(revenue)) * 10000000000)::HUGEINT
           // (2 * abs(nullif(revenue, 0)) * 10000000000)::HUGEINT)::BIGINT * 0.01
       )::DECIMAL(20, 2) AS gross_margin,
       CASE WHEN starts_with(line, 'Region,Country,') THEN 'header'
            WHEN len(f) < 14 THEN 'too_few_fields'
            WHEN list_count(days) < 2 THEN 'bad_date'
            WHEN list_count(counts) + list_count(amounts) < 7 THEN 'bad_number'
            WHEN revenue = 0 THEN 'zero_revenue'
            ELSE 'sale' END AS outcome
FROM fields
