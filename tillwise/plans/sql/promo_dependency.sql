-- uses: sales
SELECT customer_id,
       count(DISTINCT invoice_no) AS n_orders,
       count(DISTINCT invoice_no) FILTER (month(invoice_date) IN (11, 12)) AS promo_orders,
       round_even(promo_orders / (n_orders + 1e-9::DOUBLE) * 10000, 0) / 10000 AS dependency_score
FROM sales
GROUP BY customer_id
