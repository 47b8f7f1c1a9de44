-- uses: customer_features
SELECT customer_id, monetary, m_score FROM customer_features
