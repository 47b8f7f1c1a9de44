-- uses: group_means
SELECT label AS loyalty_class, customers,
       round(mean_spend, 2)::DOUBLE AS avg_revenue,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round(mean_orders, 1)::DOUBLE AS avg_orders,
       round(mean_days, 0)::DOUBLE AS avg_recency_days,
       round(100 * mean_returned, 1) AS return_rate_pct,
       round(100 * share_satisfied, 1)::DOUBLE AS pct_satisfied
FROM group_means
WHERE question = 'loyalty'
