-- uses: customer_figures
SELECT customer_id, segment, recency, frequency, lifetime_revenue, promo_dependency, return_rate_pct,
       satisfaction_flag,
       CASE WHEN recency > 90 THEN 'Long-Inactive High Value'
            WHEN dependency_score > 0.7 THEN 'Promo Dependent'
            WHEN return_rate > 0.3 THEN 'High Returner' END AS risk_flag
FROM customer_figures
WHERE value_tier = 'High' AND risk_flag IS NOT NULL
