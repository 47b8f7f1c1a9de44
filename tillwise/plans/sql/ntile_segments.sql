-- uses: rfm_base
SELECT *,
       CASE WHEN r >= 4 AND f >= 4 THEN 'Champions'
            WHEN r >= 2 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 'Need Attention'
            ELSE 'Lost' END AS segment
FROM (
    SELECT customer_id,
           ntile(5) OVER (ORDER BY recency DESC NULLS FIRST, customer_id NULLS LAST)::INT AS r,
           ntile(5) OVER (ORDER BY frequency, customer_id NULLS LAST)::INT AS f,
           ntile(5) OVER (ORDER BY monetary, customer_id NULLS LAST)::INT AS m
    FROM rfm_base
)
