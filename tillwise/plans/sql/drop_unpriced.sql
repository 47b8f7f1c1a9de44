-- uses: line_revenue
SELECT * FROM line_revenue WHERE is_return OR coalesce(unit_price > 0, true)
