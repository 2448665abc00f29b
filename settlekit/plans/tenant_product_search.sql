-- Catalog products of unexpired tenants whose name contains 'pack', with listing link.
WITH acct AS (
  SELECT tenant_id, account_exp_date FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY channel_id) = 1
), live AS (SELECT tenant_id FROM acct WHERE account_exp_date > TIMESTAMP '2022-07-01 00:00:00')
SELECT tenant_id, product_id, name, price, mrp, channel_type, your_selling_price,
  CASE WHEN lower(channel_type) = 'amazon' THEN 'https://www.amazon.in/dp/' || coalesce(serial_number, 'None')
       ELSE coalesce(serial_number, 'None') END AS link
FROM catalog_products WHERE tenant_id IN (SELECT tenant_id FROM live) AND strpos(lower(name), 'pack') > 0
