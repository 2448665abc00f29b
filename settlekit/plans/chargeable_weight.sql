-- Applied and applicable chargeable weights of every ledger row, both marketplaces' unit rules.
WITH p AS (
  SELECT tenant_id, code, length, breadth, height, weight FROM catalog_products
  QUALIFY row_number() OVER (PARTITION BY tenant_id, code ORDER BY product_id) = 1
), x AS (
  SELECT l.sales_id, l.total_items AS q, l.weight AS lw, l.shipment_length AS ll, l.shipment_breadth AS lb,
         l.shipment_height AS lh, p.code IS NOT NULL AS found, p.length AS pl, p.breadth AS pb, p.height AS ph,
         CASE WHEN coalesce(p.weight, 0) = 0 THEN 0.0 ELSE p.weight END AS pw,
         coalesce(l.weight, 0) = 0 OR coalesce(l.shipment_length, 0) = 0 OR coalesce(l.shipment_breadth, 0) = 0
           OR coalesce(l.shipment_height, 0) = 0 AS lmiss,
         p.code IS NULL OR coalesce(p.length, 0) = 0 OR coalesce(p.breadth, 0) = 0 OR coalesce(p.height, 0) = 0 AS pmiss
  FROM ledger_sales l LEFT JOIN p ON p.tenant_id = l.tenant_id AND p.code = l.sku_code
)
SELECT sales_id,
  CASE WHEN q IS NULL OR lmiss THEN NULL ELSE 0.5 * ceil(2 * greatest(lw / 1000.0, ll * lb * lh / 5000.0)) END AS az_applied_weight,
  CASE WHEN q IS NULL OR pmiss THEN NULL ELSE 0.5 * ceil(2 * greatest(pl * pb * ph / 5000.0, pw)) * q END AS az_applicable_weight,
  CASE WHEN q IS NULL OR lmiss THEN NULL ELSE 0.5 * ceil(2 * greatest(lw, ll * lb * lh / 5000.0)) * q END AS fk_applied_weight,
  CASE WHEN q IS NULL OR pmiss THEN NULL ELSE 0.5 * ceil(2 * greatest(pl * pb * ph / 5000.0, pw / 1000.0)) * q END AS fk_applicable_weight
FROM x
