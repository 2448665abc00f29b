-- uses: _amazon_audit_rows, _flipkart_audit_rows
-- Audited rows charged more than recomputed, with the settlement line each audit used.
SELECT marketplace, tenant_id, item_id, order_id, payment_id, gap, applicable_zone
FROM (SELECT * FROM _amazon_audit_rows UNION ALL SELECT * FROM _flipkart_audit_rows)
WHERE gap > 0
