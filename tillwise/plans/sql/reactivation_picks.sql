-- uses: sales, assign_segments, snapshot_date
WITH last_bought AS (
    SELECT customer_id, category
    FROM sales
    JOIN products USING (stock_code)
    JOIN assign_segments USING (customer_id)
    WHERE segment = 'At Risk' AND category IS NOT NULL AND invoice_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, category) = 1
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY launched_on DESC, stock_code)::INT AS pick_no,
       category, stock_code, launched_on
FROM last_bought
JOIN products USING (category)
ANTI JOIN sales USING (customer_id, stock_code)
WHERE launched_on <= (FROM snapshot_date)::DATE
QUALIFY pick_no <= 3
