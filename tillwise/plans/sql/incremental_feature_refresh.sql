-- uses: customer_features, line_outcomes
FROM customer_features
JOIN (
    SELECT customer_id, max(loaded_on) AS last_loaded_on
    FROM line_outcomes
    WHERE outcome IN ('sale', 'return')
    GROUP BY customer_id
) USING (customer_id)
