-- Complete (no null or NaN in the eight source columns), not cancelled lines with their total.
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       quantity * price AS total_price
FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
