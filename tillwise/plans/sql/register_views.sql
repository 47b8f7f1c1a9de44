-- uses: customer_features
SELECT * EXCLUDE (n_items, promo_orders, n_orders, rfm_score) FROM customer_features
