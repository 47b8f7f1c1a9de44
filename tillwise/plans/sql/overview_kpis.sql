-- uses: customer_features
SELECT count(*) AS customers,
       coalesce(sum(monetary), 0) AS total_revenue,
       avg(avg_order_val) AS avg_order_value,
       count(*) FILTER (segment = 'Champions') AS champions
FROM customer_features
