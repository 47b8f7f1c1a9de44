-- uses: line_outcomes
SELECT invoice_date::DATE AS trade_day, country,
       count(*) FILTER (outcome = 'sale') AS sale_rows,
       count(DISTINCT customer_id) FILTER (outcome = 'sale') AS buyers,
       coalesce(sum(quantity * unit_price) FILTER (outcome = 'sale'), 0) AS revenue,
       coalesce(sum(quantity * unit_price) FILTER (outcome = 'return'), 0) AS return_amount
FROM line_outcomes
WHERE outcome IN ('sale', 'return') AND loaded_on - invoice_date::DATE <= 7
GROUP BY ALL
