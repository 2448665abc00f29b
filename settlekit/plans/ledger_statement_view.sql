-- Flipkart ledger lines of every tenant (created by the tenant itself) over the whole period.
WITH stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) = 'flipkart')
SELECT sales_id, sellerId, order_item_id, sale_status, grand_total, sale_date FROM ledger_sales l
WHERE created_by = CAST(tenant_id AS VARCHAR)
  AND sale_date >= TIMESTAMP '2020-07-01 00:00:00'
  AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
