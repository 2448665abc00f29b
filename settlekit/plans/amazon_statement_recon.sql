-- Tax-report invoices (B2C and B2B apart) against amazon ledger invoices, whole period.
WITH sa AS (
  SELECT tenant_id, report_type, invoice_number AS k, count(*) AS n, sum(invoice_amount) AS s
  FROM amz_tax_report
  WHERE transaction_type IS NULL OR transaction_type NOT IN ('Refund', 'Cancel')
  GROUP BY tenant_id, report_type, invoice_number
), st AS (
  SELECT tenant_id, report_type, k, CASE WHEN n = 1 THEN s ELSE coalesce(s, 0) END AS amt
  FROM sa WHERE k IS NOT NULL OR n = 1
), stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) = 'amazon'),
l AS (
  SELECT tenant_id, invoice_number AS k, grand_total FROM ledger_sales l
  WHERE sale_date >= TIMESTAMP '2020-07-01 00:00:00'
    AND (sale_status IS NULL OR sale_status NOT IN ('Cancelled', 'Cancel', 'Unshipped'))
    AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
), la0 AS (
  SELECT tenant_id, k, count(*) AS n, sum(grand_total) AS s FROM l GROUP BY tenant_id, k
), la AS (
  SELECT tenant_id, k, CASE WHEN n = 1 THEN s ELSE coalesce(s, 0) END AS amt FROM la0 WHERE k IS NOT NULL OR n = 1
), j AS (
  SELECT coalesce(st.tenant_id, la.tenant_id) AS tenant_id, st.report_type, coalesce(st.k, la.k) AS invoice_number,
         CAST(st.amt AS DECIMAL(18,2)) AS statement_amount, CAST(la.amt AS DECIMAL(18,2)) AS ledger_amount,
         st.tenant_id IS NOT NULL AS sp, la.tenant_id IS NOT NULL AS lp
  FROM st FULL OUTER JOIN la ON st.tenant_id = la.tenant_id AND st.k IS NOT DISTINCT FROM la.k
)
SELECT tenant_id, report_type, invoice_number, statement_amount, ledger_amount,
       CAST(statement_amount - ledger_amount AS DECIMAL(18,2)) AS difference,
       CASE WHEN NOT lp THEN 'only_statement' WHEN NOT sp THEN 'only_ledger'
            WHEN statement_amount - ledger_amount = 0 THEN 'equal' ELSE 'mismatch' END AS recon_class
FROM j
