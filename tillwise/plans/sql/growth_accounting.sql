-- uses: sales
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS first_month
    FROM sales
    WHERE invoice_date IS NOT NULL
), expected AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS bought_before FROM active
)
SELECT month,
       count(first_month) AS buyers,
       count(*) FILTER (first_month = month) AS new_buyers,
       count(first_month) FILTER (bought_before) AS retained,
       count(*) FILTER (first_month < month AND bought_before IS NULL) AS won_back,
       count(*) FILTER (first_month IS NULL) AS lapsed
FROM active
FULL JOIN expected USING (customer_id, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY month
