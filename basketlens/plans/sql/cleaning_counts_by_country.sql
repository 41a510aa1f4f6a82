WITH checked AS (
  SELECT country, quantity, contains(invoice, 'C') AS cancelled, invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)
    AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL AS complete
  FROM invoice_lines
)
SELECT country, count(*) AS raw, count(*) FILTER (complete) AS complete, count(*) FILTER (complete AND NOT cancelled) AS not_cancelled,
       count(*) FILTER (complete AND NOT cancelled AND quantity > 0) AS positive_quantity
FROM checked
GROUP BY country
