WITH kept AS (
  SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, quantity * price AS total
  FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)
    AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND invoice_date <= TIMESTAMP '2011-12-11'
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM kept GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size) AS retention, sum(total) AS revenue
FROM kept JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
