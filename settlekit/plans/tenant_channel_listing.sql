-- Unexpired tenants (as of 2022-07-01) with their enabled non-POS channels nested.
WITH acct AS (
  SELECT tenant_id, account_exp_date FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY channel_id) = 1
), live AS (SELECT tenant_id FROM acct WHERE account_exp_date > TIMESTAMP '2022-07-01 00:00:00')
SELECT live.tenant_id,
  coalesce(list({'channel_id': c.channel_id, 'user_name': c.user_name, 'type': c.channel_type, 'sellerId': c.store_id}
                ORDER BY c.channel_id) FILTER (WHERE c.channel_id IS NOT NULL), []) AS channels
FROM live LEFT JOIN seller_channels c ON c.tenant_id = live.tenant_id AND c.active = 0
  AND c.channel_type IS NOT NULL AND lower(c.channel_type) <> 'pos'
GROUP BY live.tenant_id
