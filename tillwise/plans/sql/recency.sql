-- uses: customer_totals
SELECT customer_id, last_purchase, recency FROM customer_totals
