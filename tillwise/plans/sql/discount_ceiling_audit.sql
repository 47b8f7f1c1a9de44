-- uses: sales, segment_history
WITH judged AS (
    SELECT strftime(invoice_date, '%Y-%m') AS trade_month, segment, customer_id, quantity,
           CASE WHEN segment IN ('Champions', 'Loyal Customers', 'Promising') THEN 0
                WHEN segment IN ('Potential Loyalists', 'New Customers', 'Need Attention') THEN 10
                WHEN segment = 'At Risk' THEN 15 ELSE 20 END AS ceiling_pct,
           list_price::DECIMAL(24, 4) * (100 - ceiling_pct) * 0.01 - unit_price AS shortfall
    FROM sales
    JOIN products USING (stock_code)
    JOIN segment_history USING (customer_id)
    WHERE unit_price IS NOT NULL AND list_price IS NOT NULL
      AND invoice_date >= valid_from AND (valid_to IS NULL OR invoice_date < valid_to)
)
SELECT trade_month, segment, ceiling_pct, count(*) AS sale_rows,
       count(*) FILTER (shortfall >= 0.01) AS breach_rows,
       count(DISTINCT customer_id) FILTER (shortfall >= 0.01) AS breach_customers,
       coalesce(sum(quantity * shortfall) FILTER (shortfall >= 0.01), 0) AS excess_discount
FROM judged
GROUP BY ALL
