-- Ledger rows with their store's channel type (smallest channel id) and sale month, as snapshotted.
WITH ch AS (
  SELECT tenant_id, store_id, channel_type FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
)
SELECT l.*, lower(ch.channel_type) AS channel_type, strftime(l.sale_date, '%Y-%m') AS sale_month
FROM ledger_sales l LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
