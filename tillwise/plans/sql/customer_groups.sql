-- uses: customer_features
SELECT *,
       if(ntile(10) OVER (ORDER BY rfm_total DESC, customer_id) = 1, 'Top 10%', 'Remaining 90%') AS customer_group
FROM customer_features
