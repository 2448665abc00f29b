-- Units and ledger value per tenant, SKU and channel type.
WITH ch AS (
  SELECT tenant_id, store_id, channel_type FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
)
SELECT l.tenant_id, regexp_replace(l.sku_code, '^\s+|\s+$', '', 'g') AS sku,
       coalesce(lower(trim(ch.channel_type)), 'unknown') AS channel_type, count(*) AS rows,
       CAST(coalesce(sum(l.total_items), 0) AS BIGINT) AS units, sum(l.grand_total) AS gross
FROM ledger_sales l LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
GROUP BY ALL
