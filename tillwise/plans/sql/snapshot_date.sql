-- uses: sales
SELECT max(invoice_date) + INTERVAL 24 HOUR AS snapshot FROM sales
