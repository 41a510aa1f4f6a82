-- Interpolated 1% and 99% quantiles of quantity and price of value-model lines, from row numbers.
WITH kept AS (
  SELECT quantity, price FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0
),
long_form AS (
  SELECT 'quantity' AS column_name, quantity AS v FROM kept
  UNION ALL SELECT 'price', price FROM kept
),
sorted AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS i,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long_form
),
targets AS (
  SELECT DISTINCT column_name, n, p, 1 + (n - 1) * p AS h
  FROM sorted, (SELECT unnest([0.01, 0.99]) AS p) ps
)
SELECT t.column_name, CAST(t.p AS DOUBLE) AS probability,
       a.v + (t.h - floor(t.h)) * (b.v - a.v) AS value
FROM targets t
JOIN sorted a ON a.column_name = t.column_name AND a.i = CAST(floor(t.h) AS BIGINT)
JOIN sorted b ON b.column_name = t.column_name AND b.i = least(CAST(floor(t.h) AS BIGINT) + 1, t.n)
