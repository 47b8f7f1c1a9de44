-- uses: customer_orders, snapshot_date
WITH due AS (
    SELECT customer_id,
           unnest(['welcome_1', 'welcome_3', 'welcome_7', 'welcome_14', 'welcome_21', 'second_purchase',
                   'anniversary_6', 'anniversary_12']) AS trigger_name,
           order_time + unnest([to_days(1), to_days(3), to_days(7), to_days(14), to_days(21), to_days(14),
                                to_months(6), to_months(12)]) AS due_at
    FROM customer_orders
    WHERE order_no = 1
    UNION ALL
    SELECT customer_id, 'tenth_order', order_time FROM customer_orders WHERE order_no = 10
)
SELECT customer_id, trigger_name, due_at, count(*) AS orders_so_far
FROM due
JOIN customer_orders USING (customer_id)
WHERE order_time <= due_at AND due_at <= (FROM snapshot_date)
GROUP BY ALL
HAVING trigger_name != 'second_purchase' OR max(order_no) < 2
