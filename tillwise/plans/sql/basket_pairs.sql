-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM basket_items)
SELECT one.stock_code, other.stock_code AS other_code, one.baskets, other.baskets AS other_baskets,
       count(*) AS together
FROM counted one
JOIN counted other ON one.basket = other.basket AND one.stock_code != other.stock_code
GROUP BY ALL
