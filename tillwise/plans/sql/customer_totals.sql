-- uses: snapshot_date, sales
SELECT customer_id,
       (FROM snapshot_date) AS snapshot,
       min(invoice_date) AS first_purchase,
       max(invoice_date) AS last_purchase,
       (epoch_us((FROM snapshot_date)) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       (epoch_us((FROM snapshot_date)) - epoch_us(min(invoice_date))) // 86400000000 AS tenure_days,
       count(DISTINCT invoice_no) AS frequency,
       count(DISTINCT stock_code) AS n_items,
       sum(quantity)::BIGINT AS total_qty,
       sum(revenue) AS monetary,
       (sum(revenue) FILTER (invoice_no IS NOT NULL))::DOUBLE / count(DISTINCT invoice_no) AS avg_order_val
FROM sales
GROUP BY customer_id
