-- uses: basket_items, basket_pairs
SELECT stock_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, other_code)::INT AS pick_no,
       other_code, together,
       together / baskets AS confidence,
       (together / baskets) / (other_baskets / (SELECT max(basket) FROM basket_items)) AS lift
FROM basket_pairs
QUALIFY pick_no <= 3
