-- uses: customer_figures
SELECT customer_id, recency, frequency, lifetime_revenue, promo_dependency, satisfaction_flag, tenure_days
FROM customer_figures
WHERE segment = 'Champions'
