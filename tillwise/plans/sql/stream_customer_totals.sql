-- uses: customer_totals, promo_dependency, return_rate
SELECT customer_id, first_purchase, last_purchase, frequency, n_items, total_qty, monetary, promo_orders, return_qty
FROM customer_totals
JOIN promo_dependency USING (customer_id)
JOIN return_rate USING (customer_id)
