-- uses: customer_features, segment_profile
SELECT (SELECT count(*) FROM customer_features) AS total_customers,
       coalesce(sum(total_revenue::DECIMAL(28, 2)), 0)::DOUBLE AS total_revenue,
       avg(avg_dependency) AS avg_dependency,
       100 * avg(pct_satisfied) AS pct_satisfied
FROM segment_profile
