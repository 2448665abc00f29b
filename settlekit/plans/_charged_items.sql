SELECT * FROM (
  SELECT l.*, lower(c.channel_type) AS marketplace,
         row_number() OVER (PARTITION BY l.tenant_id, l.order_item_id, lower(c.channel_type) ORDER BY l.sales_id) AS pick
  FROM ledger_sales l
  JOIN (SELECT DISTINCT tenant_id, store_id, lower(channel_type) AS channel_type FROM seller_channels) c
    ON c.tenant_id = l.tenant_id AND c.store_id = l."sellerId"
  WHERE l.order_item_id IS NOT NULL AND l.sale_date >= TIMESTAMP '2020-07-01'
) WHERE pick = 1
