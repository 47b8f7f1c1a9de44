-- uses: sales, assign_segments
WITH favourites AS (
    SELECT customer_id, category, sum(revenue) AS category_revenue
    FROM sales
    JOIN products USING (stock_code)
    JOIN assign_segments USING (customer_id)
    WHERE segment = 'Loyal Customers' AND category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, category) = 1
), premium AS (
    SELECT category, stock_code, count(DISTINCT customer_id) AS buyers
    FROM products
    LEFT JOIN sales USING (stock_code)
    WHERE price_tier = 'premium'
    GROUP BY ALL
), offers AS (
    SELECT customer_id, stock_code
    FROM favourites
    JOIN premium USING (category)
    ANTI JOIN sales USING (customer_id, stock_code)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, stock_code) = 1
)
FROM favourites LEFT JOIN offers USING (customer_id)
