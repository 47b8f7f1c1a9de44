-- uses: customer_totals
SELECT customer_id, first_purchase, tenure_days FROM customer_totals
