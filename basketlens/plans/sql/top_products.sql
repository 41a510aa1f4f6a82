-- The ten product codes on the most complete lines; ties by code in code-point order.
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code COLLATE "C") AS INTEGER) AS rank, stock_code, lines
FROM (
  SELECT stock_code, count(*) AS lines
  FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  GROUP BY stock_code
)
QUALIFY rank <= 10
