-- uses: customer_features
-- The features as customer lists show them.
SELECT *,
       round(monetary, 0)::DOUBLE AS revenue,
       round(monetary, 2)::DOUBLE AS lifetime_revenue,
       round(dependency_score::DECIMAL(5, 4), 3)::DOUBLE AS promo_dependency,
       round(100 * return_rate, 1) AS return_rate_pct
FROM customer_features
