-- uses: clean_lines
SELECT *,
       units_returned / nullif(units_sold, 0) AS return_ratio,
       sum(units_returned) OVER shelf / nullif(sum(units_sold) OVER shelf, 0) AS category_ratio
FROM (
    SELECT stock_code, category,
           coalesce(sum(quantity) FILTER (kind = 'sale'), 0)::BIGINT AS units_sold,
           coalesce(abs(sum(quantity) FILTER (kind = 'return')), 0)::BIGINT AS units_returned
    FROM clean_lines
    JOIN products USING (stock_code)
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY category)
