-- Recency (whole days to 2011-12-11, rounded down), distinct invoices and total spend per customer.
SELECT customer_id,
       CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-11 00:00:00') / 86400000000) AS BIGINT) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(CAST(quantity * price AS DECIMAL(28, 8))) AS DOUBLE) AS monetary
FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
GROUP BY customer_id
