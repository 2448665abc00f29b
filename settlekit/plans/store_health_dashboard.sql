-- uses: flipkart_statement_recon, amazon_shipping_fee_audit, flipkart_shipping_fee_audit, unsettled_items
-- Per-tenant reconciliation problems, audit gap and unsettled items.
WITH t AS (SELECT DISTINCT tenant_id FROM ledger_sales),
rc AS (SELECT tenant_id, count(*) FILTER (WHERE recon_class = 'mismatch') AS m,
              count(*) FILTER (WHERE recon_class = 'only_statement') AS s,
              count(*) FILTER (WHERE recon_class = 'only_ledger') AS l FROM flipkart_statement_recon GROUP BY tenant_id),
g AS (SELECT tenant_id, sum(gap) AS gap FROM (SELECT tenant_id, gap FROM amazon_shipping_fee_audit
      UNION ALL SELECT tenant_id, gap FROM flipkart_shipping_fee_audit) GROUP BY tenant_id),
u AS (SELECT tenant_id, count(*) AS n FROM unsettled_items GROUP BY tenant_id)
SELECT t.tenant_id, coalesce(rc.m, 0) AS mismatches, coalesce(rc.s, 0) AS only_statement, coalesce(rc.l, 0) AS only_ledger,
       coalesce(g.gap, 0.0) AS audit_gap, coalesce(u.n, 0) AS unsettled
FROM t LEFT JOIN rc USING (tenant_id) LEFT JOIN g USING (tenant_id) LEFT JOIN u USING (tenant_id)
