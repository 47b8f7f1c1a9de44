SELECT customer_id,
       DATE '2011-12-10' - max(invoice_date)::DATE AS recency,
       count(DISTINCT invoice_no) AS frequency,
       sum(quantity * unit_price) AS monetary
FROM invoice_lines
WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0 AND unit_price > 0
GROUP BY customer_id
