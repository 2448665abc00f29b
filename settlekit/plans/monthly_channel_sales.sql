-- Ledger sales per tenant, channel type and month key.
WITH ch AS (
  SELECT tenant_id, store_id, channel_type FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
), r AS (
  SELECT l.*, coalesce(lower(trim(ch.channel_type)), 'unknown') AS ctype, strftime(l.sale_date, '%Y_%m') AS month_key
  FROM ledger_sales l LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
)
SELECT tenant_id, ctype AS channel_type, month_key, count(*) AS ledger_rows, count(DISTINCT order_id) AS orders,
       sum(grand_total) AS gross,
       count(*) FILTER (WHERE sale_status IN ('Cancelled', 'Cancel', 'Cancellation', 'Merchant Cancelled', 'User Cancelled')) AS cancelled_rows
FROM r GROUP BY ALL
