-- uses: customer_totals, clean_lines
SELECT customer_id,
       coalesce(returned, 0)::BIGINT AS return_qty,
       return_qty / (total_qty + return_qty + 1e-9::DOUBLE) AS return_rate
FROM customer_totals
LEFT JOIN (
    SELECT customer_id, abs(sum(quantity)) AS returned FROM clean_lines WHERE kind = 'return' GROUP BY customer_id
) USING (customer_id)
