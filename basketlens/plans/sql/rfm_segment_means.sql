WITH segments AS (
  -- RFM segmentation by brute force: global row numbers and explicit order statistics.
  WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_date IS NOT NULL
      AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL AND country IS NOT NULL
      AND NOT contains(invoice, 'C')
  ),
  per_customer AS (
    SELECT customer_id,
           CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-11 00:00:00') / 86400000000) AS BIGINT) AS recency,
           count(DISTINCT invoice) AS frequency,
           CAST(sum(CAST(quantity * price AS DECIMAL(28, 8))) AS DOUBLE) AS monetary
    FROM clean GROUP BY customer_id
  ),
  metrics AS (SELECT * FROM per_customer WHERE monetary > 0),
  sized AS (SELECT count(*) AS n FROM metrics),
  pos AS (
    SELECT k, 1 + ((n - 1) * k) // 5 AS lo, ((n - 1) * k) % 5 AS rem, n
    FROM (SELECT unnest([1, 2, 3, 4]) AS k) ks, sized
  ),
  r_sorted AS (SELECT recency AS v, row_number() OVER (ORDER BY recency) AS i FROM metrics),
  m_sorted AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) AS i FROM metrics),
  r_edges AS (
    SELECT pos.k, a.v + pos.rem / 5.0 * (b.v - a.v) AS e
    FROM pos JOIN r_sorted a ON a.i = pos.lo JOIN r_sorted b ON b.i = least(pos.lo + 1, pos.n)
  ),
  m_edges AS (
    SELECT pos.k, a.v + pos.rem / 5.0 * (b.v - a.v) AS e
    FROM pos JOIN m_sorted a ON a.i = pos.lo JOIN m_sorted b ON b.i = least(pos.lo + 1, pos.n)
  ),
  ranked AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM metrics),
  scored AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(5 - (SELECT count(*) FROM r_edges WHERE e < ranked.recency) AS INTEGER) AS recency_score,
           CAST(1 + (SELECT count(*) FROM pos WHERE 5 * ranked.rk > 5 + (pos.n - 1) * pos.k) AS INTEGER) AS frequency_score,
           CAST(1 + (SELECT count(*) FROM m_edges WHERE e < ranked.monetary) AS INTEGER) AS monetary_score
    FROM ranked
  )
  SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
         CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score,
         CASE
           WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
           WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_Risk'
           WHEN recency_score <= 2 THEN 'cant_loose'
           WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
           WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
           WHEN recency_score IN (3, 4) AND frequency_score >= 4 THEN 'loyal_customers'
           WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
           WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
           WHEN frequency_score IN (2, 3) THEN 'potential_loyalists'
           ELSE 'champions'
         END AS segment
  FROM scored
)
SELECT segment, avg(recency) AS recency_mean, avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM segments
GROUP BY segment
