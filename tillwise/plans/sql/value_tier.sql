-- uses: customer_features
SELECT customer_id, monetary, value_tier FROM customer_features
