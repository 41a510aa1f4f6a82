SELECT *
FROM invoice_lines
ORDER BY loaded_at NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST, invoice_date NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
         customer_id NULLS FIRST, description NULLS FIRST, country NULLS FIRST
LIMIT 5
