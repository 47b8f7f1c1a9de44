-- uses: customer_features
SELECT customer_id, recency, r_score FROM customer_features
