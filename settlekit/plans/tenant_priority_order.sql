-- Unexpired tenants ordered by priority then id, both descending.
WITH acct AS (
  SELECT tenant_id, account_exp_date, account_type, account_priority FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY channel_id) = 1
)
SELECT row_number() OVER (ORDER BY account_priority DESC NULLS LAST, tenant_id DESC) AS seq, tenant_id, account_type,
       account_priority
FROM acct WHERE account_exp_date > TIMESTAMP '2022-07-01 00:00:00'
