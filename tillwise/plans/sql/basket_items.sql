-- uses: sales
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, invoice_no) AS basket, stock_code
FROM sales
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
