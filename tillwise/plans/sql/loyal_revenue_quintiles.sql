-- uses: group_means
SELECT label::INT AS revenue_quintile, customers,
       round(mean_days, 0)::DOUBLE AS avg_recency,
       round(mean_orders, 1)::DOUBLE AS avg_frequency,
       round(mean_spend, 2)::DOUBLE AS avg_revenue,
       round(mean_dependency, 3)::DOUBLE AS avg_promo_dependency,
       round((mean_tenure / 365.25)::DECIMAL(28, 9), 1)::DOUBLE AS avg_tenure_years
FROM group_means
WHERE question = 'loyal band'
