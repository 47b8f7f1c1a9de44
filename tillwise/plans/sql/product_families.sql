-- uses: basket_pairs, basket_items
WITH RECURSIVE links AS (
    FROM basket_pairs WHERE together >= 3 AND 20 * together >= baskets + other_baskets - together
), reached(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM basket_items
    UNION
    SELECT reached.stock_code, other_code FROM reached JOIN links ON links.stock_code = relative
)
SELECT stock_code, min(relative) AS family, count(*) OVER (PARTITION BY min(relative)) AS family_size
FROM reached
GROUP BY stock_code
