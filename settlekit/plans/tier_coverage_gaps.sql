-- Ledger rows without a covering tier range and overlapping range pairs, per store (pairs by brute force).
WITH t AS (SELECT row_number() OVER () AS id, * FROM seller_tiers),
cov AS (
  SELECT l.sellerId, l.sales_id,
         EXISTS (SELECT 1 FROM seller_tiers t WHERE t.store_id = l.sellerId AND t.start_date <= CAST(l.sale_date AS DATE)
                 AND CAST(l.sale_date AS DATE) <= t.end_date) AS covered
  FROM ledger_sales l
), pairs AS (
  SELECT a.store_id, count(*) AS overlapping_pairs FROM t a JOIN t b ON a.store_id = b.store_id AND a.id < b.id
  WHERE (a.end_date IS NULL OR a.start_date <= a.end_date) AND (b.end_date IS NULL OR b.start_date <= b.end_date)
    AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31') AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
  GROUP BY a.store_id
)
SELECT c.sellerId, count(*) AS ledger_rows, count(*) FILTER (WHERE NOT c.covered) AS uncovered_rows,
       coalesce(any_value(p.overlapping_pairs), 0) AS overlapping_pairs
FROM cov c LEFT JOIN pairs p ON p.store_id = c.sellerId GROUP BY c.sellerId
