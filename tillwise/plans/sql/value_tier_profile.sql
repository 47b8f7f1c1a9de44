-- uses: group_means
SELECT label AS value_tier, customers,
       round(mean_days, 0)::DOUBLE AS avg_recency,
       round(mean_orders, 1)::DOUBLE AS avg_frequency,
       round(mean_tenure) AS avg_tenure_days,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round(100 * mean_returned, 1) AS avg_return_rate_pct,
       round(100 * share_satisfied, 1)::DOUBLE AS pct_satisfied,
       round(mean_spend, 2)::DOUBLE AS avg_revenue
FROM group_means
WHERE question = 'tier'
