-- uses: group_means
SELECT label AS country, customers,
       round(mean_spend, 0)::DOUBLE AS avg_revenue_per_customer,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round(spend, 0)::DOUBLE AS total_revenue,
       round((spend / customers * (1 - raw_dependency))::DECIMAL(28, 7), 0)::DOUBLE AS opportunity_score
FROM group_means
WHERE question = 'country' AND customers >= 5
ORDER BY opportunity_score DESC, country NULLS LAST
LIMIT 15
