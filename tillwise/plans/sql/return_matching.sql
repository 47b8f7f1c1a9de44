-- uses: clean_lines
-- Every unit is one bracket: a sale opens the level that it reaches, and a return closes the one it leaves.
WITH lots AS (
    SELECT customer_id, stock_code, invoice_date, kind, sum(abs(quantity))::BIGINT AS size,
           coalesce(sum(revenue), 0) AS revenue
    FROM clean_lines
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL AND quantity != 0
    GROUP BY ALL
), balances AS (
    SELECT *, sum(if(kind = 'sale', size, -size))
                  OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date, kind DESC)::BIGINT AS balance
    FROM lots
), brackets AS (
    SELECT *, unnest(if(kind = 'sale', range(balance - size, balance), range(balance, balance + size))) AS level
    FROM balances
), paired AS (
    SELECT *, lag({'time': invoice_date, 'size': size, 'revenue': revenue})
                  OVER (PARTITION BY customer_id, stock_code, level ORDER BY invoice_date, kind DESC) AS sale
    FROM brackets
)
SELECT customer_id, stock_code, invoice_date AS return_time, sale.time AS sale_time, count(*) AS units,
       count(*) * sale.revenue::DOUBLE / sale.size AS sale_value
FROM paired
WHERE kind = 'return'
GROUP BY customer_id, stock_code, invoice_date, sale
