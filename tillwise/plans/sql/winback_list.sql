-- uses: customer_figures
SELECT customer_id, recency, revenue, promo_dependency AS dependency,
       CASE WHEN monetary > 1000 THEN 'Tier-1: Concierge'
            WHEN monetary > 500 THEN 'Tier-2: Email Seq'
            ELSE 'Tier-3: Monitor' END AS action
FROM customer_figures
WHERE segment = 'At Risk'
