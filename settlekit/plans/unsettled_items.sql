-- Delivered ledger items of settled marketplaces with no settlement line 30 days before 2022-07-31.
WITH stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) IN ('flipkart', '2gud', 'amazon'))
SELECT sales_id, tenant_id, sellerId, order_item_id, sale_date, grand_total,
       CAST(DATE '2022-07-31' - CAST(sale_date AS DATE) AS INTEGER) AS days_open
FROM ledger_sales l
WHERE sale_status = 'Delivered' AND CAST(sale_date AS DATE) <= DATE '2022-07-31' - INTERVAL 30 DAY
  AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
  AND NOT EXISTS (SELECT 1 FROM payment_records p WHERE p.store_id = l.sellerId AND p.order_item_id = l.order_item_id)
