SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country FROM invoice_lines
