-- uses: sales
WITH dated AS (
    SELECT *, date_trunc('month', invoice_date) AS sold_in,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM sales
    WHERE invoice_date IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(sold_in) FROM dated))))::INT AS month_number
    FROM dated
    GROUP BY cohort
)
SELECT strftime(grid.cohort, '%Y-%m') AS cohort_month, month_number, cohort_size,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / cohort_size AS retention_rate,
       coalesce(sum(dated.revenue), 0) AS revenue,
       sum(sum(dated.revenue)) OVER (PARTITION BY grid.cohort ORDER BY month_number) / cohort_size
           AS cum_revenue_per_customer
FROM grid
LEFT JOIN dated ON dated.cohort = grid.cohort AND date_diff('month', dated.cohort, sold_in) = month_number
GROUP BY grid.cohort, month_number, cohort_size
