SELECT strftime(first_seen, '%Y-%m') AS cohort_month,
       date_diff('month', date_trunc('month', first_seen), date_trunc('month', invoice_date))::INT AS month_number,
       count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_seen
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
GROUP BY ALL
