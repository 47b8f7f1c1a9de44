-- uses: drop_admin_codes
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country,
       CASE WHEN invoice_no LIKE 'C%' THEN 'return' ELSE 'sale' END AS kind,
       CAST(quantity * unit_price AS DECIMAL(38, 4)) AS revenue
FROM drop_admin_codes
WHERE invoice_no LIKE 'C%' OR (quantity > 0 AND (unit_price IS NULL OR unit_price > 0))
