-- uses: sales
SELECT customer_id, invoice_date AS quiet_since, invoice_date + INTERVAL 30 DAY AS alert_at,
       lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_at
FROM (SELECT DISTINCT customer_id, invoice_date FROM sales WHERE invoice_date IS NOT NULL)
QUALIFY coalesce(returned_at > alert_at, true) AND alert_at <= max(invoice_date) OVER ()
