-- uses: sales
SELECT customer_id, invoice_no, row_number() OVER in_time AS order_no, order_time, order_value,
       (epoch_us(order_time) - epoch_us(lag(order_time) OVER in_time)) / 86400000000 AS gap_days,
       sum(order_value) OVER in_time AS running_value
FROM (
    SELECT customer_id, invoice_no, min(invoice_date) AS order_time, sum(revenue) AS order_value
    FROM sales
    GROUP BY ALL
)
WHERE invoice_no IS NOT NULL AND order_time IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_time, invoice_no)
