-- uses: customer_totals
SELECT customer_id, avg_order_val FROM customer_totals
