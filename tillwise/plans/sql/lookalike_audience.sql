-- uses: customer_groups, ideal_customer_profile
SELECT customer_id, segment, recency, frequency, monetary, rfm_total
FROM customer_groups rest
SEMI JOIN ideal_customer_profile best
    ON best.customer_group = 'Top 10%'
    AND recency <= max_recency_cutoff AND frequency >= min_frequency_cutoff AND monetary >= min_revenue_cutoff
WHERE rest.customer_group = 'Remaining 90%'
