-- uses: customer_features
SELECT customer_id, frequency, f_score FROM customer_features
