-- uses: group_means
SELECT label AS segment, customers,
       round(least_spend, 0)::DOUBLE AS min_revenue,
       round(mean_spend, 0)::DOUBLE AS avg_revenue,
       round(most_spend, 0)::DOUBLE AS max_revenue,
       round(mean_days, 0)::DOUBLE AS avg_recency,
       round(mean_orders, 1)::DOUBLE AS avg_frequency,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round((mean_tenure / 365)::DECIMAL(28, 9), 1)::DOUBLE AS avg_tenure_years,
       round(100 * mean_returned, 1) AS return_rate_pct,
       list_position(['Champions', 'Loyal Customers', 'At Risk', 'Can''t Lose Them', 'Potential Loyalists',
                      'Need Attention', 'Promising', 'New Customers', 'Lost'], label) AS retention_priority
FROM group_means
WHERE question = 'segment'
