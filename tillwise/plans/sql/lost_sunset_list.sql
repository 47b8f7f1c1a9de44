-- uses: customer_figures
SELECT customer_id, recency, revenue,
       CASE WHEN dependency_score > 0.7 THEN 'Phase Out Now'
            WHEN monetary > 300 THEN 'Last-Chance Offer'
            ELSE 'Suppress' END AS recommendation
FROM customer_figures
WHERE segment = 'Lost'
