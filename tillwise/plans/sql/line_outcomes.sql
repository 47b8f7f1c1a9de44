-- uses: service_codes
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'anonymous'
            WHEN upper(stock_code) IN (FROM service_codes) THEN 'service_code'
            WHEN invoice_no LIKE 'C%' THEN 'return'
            WHEN unit_price <= 0 THEN 'unpriced'
            WHEN coalesce(quantity, 0) <= 0 THEN 'no_quantity'
            ELSE 'sale' END AS outcome
FROM invoice_lines
