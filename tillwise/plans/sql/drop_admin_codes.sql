-- uses: drop_anonymous, service_codes
SELECT * FROM drop_anonymous WHERE stock_code IS NULL OR upper(stock_code) NOT IN (FROM service_codes)
