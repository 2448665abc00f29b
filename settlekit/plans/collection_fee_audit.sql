-- uses: _charged_items
WITH items AS (SELECT * FROM _charged_items WHERE marketplace = 'flipkart'),
orders AS (
  SELECT tenant_id, order_id, CAST(coalesce(sum(grand_total), 0) AS DECIMAL(18,2)) AS order_value, min(CAST(sale_date AS DATE)) AS order_date
  FROM items GROUP BY ALL),
lines AS (
  SELECT o.tenant_id, o.order_id, max(CASE WHEN upper(trim(s.payment_mode)) = 'COD' THEN 1 ELSE 0 END) AS cod, -sum(coalesce(s.collection_fee, 0)) AS applied
  FROM (SELECT DISTINCT tenant_id, order_id, "sellerId" FROM items) o
  JOIN (SELECT DISTINCT payment_id, store_id, order_id FROM payment_records) p ON p.store_id = o."sellerId" AND p.order_id = o.order_id
  JOIN settlement_charges s ON s.payment_id = p.payment_id
  GROUP BY ALL),
rows AS (
  SELECT o.*, CASE WHEN cod = 1 THEN 'COD' ELSE 'PREPAID' END AS payment_mode, CAST(applied AS DECIMAL(18,2)) AS applied_fee
  FROM orders o JOIN lines l ON l.tenant_id = o.tenant_id AND l.order_id = o.order_id),
priced AS (
  SELECT r.*, (
    SELECT max(f.fee) FROM fee_slabs f
    WHERE f.fee_type = 'collection_fee' AND (f.payment_mode IS NULL OR f.payment_mode = r.payment_mode)
      AND f.value_from <= r.order_value AND (f.value_to IS NULL OR r.order_value < f.value_to)
      AND f.card_id = (SELECT arg_max(k.card_id, (k.valid_from, k.card_id)) FROM fee_slabs k
                       WHERE k.fee_type = 'collection_fee' AND k.valid_from <= r.order_date AND (k.valid_to IS NULL OR r.order_date <= k.valid_to))
  ) AS applicable_fee FROM rows r)
SELECT tenant_id, order_id, order_date, payment_mode, order_value, applied_fee, applicable_fee, applied_fee - applicable_fee AS gap FROM priced
