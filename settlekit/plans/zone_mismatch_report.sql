-- uses: amazon_shipping_fee_audit, flipkart_shipping_fee_audit
-- Audited rows whose charged zone differs from the recomputed zone, returns excluded.
SELECT marketplace, tenant_id, order_id, item_id, applied_zone, applicable_zone, sale_status
FROM (SELECT * FROM amazon_shipping_fee_audit UNION ALL SELECT * FROM flipkart_shipping_fee_audit) a
WHERE applied_zone IS DISTINCT FROM applicable_zone
  AND (sale_status IS NULL OR sale_status <> 'Return')
  AND (marketplace <> 'flipkart' OR (applied_zone IS NOT NULL AND applied_zone NOT IN ('', '0')))
