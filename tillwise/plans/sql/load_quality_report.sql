-- uses: service_codes
SELECT loaded_on,
       count(*) AS line_count,
       count(*) FILTER (invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL
                        OR invoice_date IS NULL OR unit_price IS NULL) AS incomplete,
       count(*) FILTER (loaded_on - invoice_date::DATE > 1) AS late,
       count(*) FILTER (is_unknown) AS unknown_codes,
       count(*) FILTER (copy_no > 1) AS repeats
FROM (
    SELECT *,
           stock_code NOT IN (SELECT stock_code FROM products)
               AND upper(stock_code) NOT IN (FROM service_codes) AS is_unknown,
           row_number() OVER (
               PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                            customer_id, country
               ORDER BY loaded_on) AS copy_no
    FROM invoice_lines
)
GROUP BY loaded_on
