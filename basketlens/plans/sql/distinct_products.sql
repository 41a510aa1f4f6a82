-- Exact number of distinct product codes among complete lines.
SELECT count(DISTINCT stock_code) AS distinct_products
FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
