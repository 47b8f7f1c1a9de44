-- uses: drop_admin_codes
SELECT *, coalesce(invoice_no LIKE 'C%', false) AS is_return FROM drop_admin_codes
