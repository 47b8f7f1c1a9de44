-- uses: flag_returns
SELECT *, CAST(quantity * unit_price AS DECIMAL(38, 4)) AS revenue FROM flag_returns
