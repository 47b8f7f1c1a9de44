-- uses: basket_items
WITH RECURSIVE everything AS (
    SELECT max(basket) AS n FROM basket_items
), listed AS (
    SELECT basket, stock_code, category FROM basket_items JOIN products USING (stock_code)
), held(basket, stock_codes, category_list, baskets) AS (
    SELECT basket, [stock_code], [category], count(*) OVER (PARTITION BY stock_code) FROM listed
    UNION ALL
    SELECT basket, list_append(stock_codes, stock_code), list_append(category_list, category),
           count(*) OVER (PARTITION BY stock_codes, stock_code)
    FROM held
    JOIN listed USING (basket)
    WHERE stock_code > stock_codes[-1] AND baskets >= 5 AND 1000 * baskets >= (FROM everything)
)
SELECT DISTINCT stock_codes, len(stock_codes)::INT AS bundle_size, list_unique(category_list)::INT AS categories,
       baskets, baskets / (FROM everything) AS support
FROM held
WHERE categories >= 2 AND baskets >= 5 AND 1000 * baskets >= (FROM everything)
