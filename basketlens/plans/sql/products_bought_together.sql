-- Pairs of products on the same invoice, with support, confidence and lift.
WITH baskets AS (
  SELECT DISTINCT invoice, stock_code
  FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND regexp_matches(stock_code, '^[0-9]{5}')
),
total AS (SELECT count(DISTINCT invoice) AS n FROM baskets),
sold AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
  GROUP BY ALL
)
SELECT product_a, product_b, baskets,
       baskets / total.n AS support, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
       (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN sold a ON a.stock_code = product_a JOIN sold b ON b.stock_code = product_b CROSS JOIN total
