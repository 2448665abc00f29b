-- uses: _amazon_audit_rows
-- Amazon shipping fee audit over the whole period: one row per tenant and order.
SELECT tenant_id, order_id, item_id, marketplace, warehouse, applied_zone, applicable_zone, applied_fee, applicable_fee, gap, sale_status, order_date, applied_weight, applicable_weight, reco_head, error_reason FROM _amazon_audit_rows
