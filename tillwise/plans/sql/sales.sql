-- uses: clean_lines
SELECT * REPLACE (coalesce(revenue, 0) AS revenue) FROM clean_lines WHERE kind = 'sale'
