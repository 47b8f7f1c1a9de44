-- uses: customer_orders
SELECT strftime(one.order_time, '%Y-%m') AS cohort_month,
       count(*) AS customers,
       count(two.order_no) / count(*) AS second_order_rate,
       count(three.order_no) / count(*) AS third_order_rate,
       count(*) FILTER (age >= 30) AS eligible_30,
       count(*) FILTER (age >= 30 AND two.gap_days <= 30) / nullif(eligible_30, 0) AS retention_30,
       count(*) FILTER (age >= 90) AS eligible_90,
       count(*) FILTER (age >= 90 AND two.gap_days <= 90) / nullif(eligible_90, 0) AS retention_90,
       median(two.gap_days) AS median_days_to_second
FROM (SELECT *, (epoch_us(max(order_time) OVER ()) - epoch_us(order_time)) // 86400000000 AS age FROM customer_orders) one
LEFT JOIN customer_orders two ON two.customer_id = one.customer_id AND two.order_no = 2
LEFT JOIN customer_orders three ON three.customer_id = one.customer_id AND three.order_no = 3
WHERE one.order_no = 1
GROUP BY cohort_month
