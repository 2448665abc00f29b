-- uses: _flipkart_audit_rows
-- Flipkart items whose charged weight slab differs from the slab of the recomputed weight.
WITH a AS (
  SELECT r.*, regexp_extract(p.extra_details, 'Chargeable Weight Slab:\s*([^\n]+?)\s*(?:\n|$)', 1) AS charged_slab,
         CASE WHEN coalesce(applicable_weight, 0) <> 0 THEN applicable_weight
              WHEN coalesce(applied_weight, 0) <> 0 THEN applied_weight END AS fw
  FROM _flipkart_audit_rows r JOIN payment_records p ON p.payment_id = r.payment_id
), b AS (
  SELECT *, CASE WHEN fw IS NULL THEN NULL WHEN fw <= 0.5 THEN '0.0-0.5' WHEN fw <= 1.0 THEN '0.5-1.0'
                 WHEN fw <= 1.5 THEN '1.0-1.5' WHEN fw <= 2.0 THEN '1.5-2.0' WHEN fw <= 3.0 THEN '2.0-3.0'
                 WHEN fw <= 12.0 THEN '3.0-12.0' ELSE '>12.0' END AS recomputed_slab
  FROM a
)
SELECT tenant_id, item_id, order_id, charged_slab, recomputed_slab, applied_fee, applicable_fee, gap
FROM b WHERE charged_slab <> '' AND recomputed_slab IS NOT NULL AND charged_slab <> recomputed_slab
