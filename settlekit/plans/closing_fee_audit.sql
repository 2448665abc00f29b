-- uses: _charged_items
WITH lines AS (
  SELECT store_id, order_item_id, round(-sum(coalesce(TRY_CAST(regexp_extract(
           regexp_extract(extra_details, 's:8:"Commsion";a:\d+:\{([^}]*)\}', 1),
           '"Closing Fee";(?:d:|i:|s:\d+:")(-?[0-9.]+)', 1) AS DECIMAL(28,6)), 0)), 2) AS applied
  FROM payment_records WHERE extra_details IS NOT NULL GROUP BY ALL),
rows AS (
  SELECT i.tenant_id, i.order_item_id AS item_id, i.order_id, CAST(i.sale_date AS DATE) AS order_date, i.grand_total AS item_value,
         CAST(l.applied AS DECIMAL(18,2)) AS applied_fee
  FROM _charged_items i JOIN lines l ON l.store_id = i."sellerId" AND l.order_item_id = i.order_item_id
  WHERE i.marketplace = 'amazon'),
priced AS (
  SELECT r.*, (
    SELECT max(f.fee) FROM fee_slabs f
    WHERE f.fee_type = 'closing_fee' AND f.payment_mode IS NULL
      AND f.value_from <= r.item_value AND (f.value_to IS NULL OR r.item_value < f.value_to)
      AND f.card_id = (SELECT arg_max(k.card_id, (k.valid_from, k.card_id)) FROM fee_slabs k
                       WHERE k.fee_type = 'closing_fee' AND k.valid_from <= r.order_date AND (k.valid_to IS NULL OR r.order_date <= k.valid_to))
  ) AS applicable_fee FROM rows r)
SELECT tenant_id, item_id, order_id, order_date, item_value, applied_fee, applicable_fee, applied_fee - applicable_fee AS gap FROM priced
