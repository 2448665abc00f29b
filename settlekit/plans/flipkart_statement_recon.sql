-- Sales report (net of cancellations per item) against the flipkart/2gud ledger, whole period.
WITH s AS (
  SELECT tenant_id, store_id, event_sub_type, upload_id, final_invoice_amount AS amount,
         replace(order_item_id, '''', '') AS k
  FROM fk_sales_report WHERE event_sub_type IN ('Sale', 'Cancellation')
), latest AS (
  SELECT * FROM s QUALIFY upload_id = max(upload_id) OVER (PARTITION BY store_id, k, event_sub_type)
), sa AS (
  SELECT tenant_id, k,
    count(*) FILTER (WHERE event_sub_type = 'Sale') AS sale_n,
    sum(amount) FILTER (WHERE event_sub_type = 'Sale') AS sale_sum,
    count(*) FILTER (WHERE event_sub_type = 'Cancellation') AS cancel_n,
    sum(amount) FILTER (WHERE event_sub_type = 'Cancellation') AS cancel_sum
  FROM latest GROUP BY tenant_id, k
), st AS (
  SELECT tenant_id, k,
    (CASE WHEN sale_n = 1 THEN sale_sum ELSE coalesce(sale_sum, 0) END)
    - coalesce(CASE WHEN cancel_n = 0 THEN NULL WHEN cancel_n = 1 THEN cancel_sum ELSE coalesce(cancel_sum, 0) END, 0) AS amt
  FROM sa WHERE sale_n > 0
), st2 AS (SELECT tenant_id, k, amt FROM st WHERE amt IS NULL OR amt <> 0),
stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) IN ('flipkart', '2gud')),
l AS (
  SELECT tenant_id, replace(order_item_id, '''', '') AS k, grand_total FROM ledger_sales l
  WHERE sale_date >= TIMESTAMP '2020-07-01 00:00:00'
    AND (sale_status IS NULL OR sale_status NOT IN ('Cancelled', 'Cancellation', 'Hold', 'Cancel'))
    AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
), la AS (
  SELECT tenant_id, k, CASE WHEN count(*) = 1 THEN sum(grand_total) ELSE coalesce(sum(grand_total), 0) END AS amt
  FROM l GROUP BY tenant_id, k
), j AS (
  SELECT coalesce(st2.tenant_id, la.tenant_id) AS tenant_id, coalesce(st2.k, la.k) AS order_item_id,
         CAST(st2.amt AS DECIMAL(18,2)) AS statement_amount, CAST(la.amt AS DECIMAL(18,2)) AS ledger_amount,
         st2.tenant_id IS NOT NULL AS sp, la.tenant_id IS NOT NULL AS lp
  FROM st2 FULL OUTER JOIN la ON st2.tenant_id = la.tenant_id AND st2.k IS NOT DISTINCT FROM la.k
)
SELECT tenant_id, order_item_id, statement_amount, ledger_amount,
       CAST(statement_amount - ledger_amount AS DECIMAL(18,2)) AS difference,
       CASE WHEN NOT lp THEN 'only_statement' WHEN NOT sp THEN 'only_ledger'
            WHEN statement_amount - ledger_amount = 0 THEN 'equal' ELSE 'mismatch' END AS recon_class
FROM j
