-- uses: _amazon_audit_rows, _flipkart_audit_rows
-- Audited rows, overcharged rows and overcharge per marketplace, store and month.
SELECT a.marketplace, a.tenant_id, l.sellerId, strftime(a.order_date, '%Y_%m') AS month_key, count(*) AS audited,
       count(*) FILTER (WHERE a.gap > 0) AS overcharged, sum(a.gap) FILTER (WHERE a.gap > 0) AS overcharge,
       sum(a.applied_fee) AS charged
FROM (SELECT * FROM _amazon_audit_rows UNION ALL SELECT * FROM _flipkart_audit_rows) a
JOIN ledger_sales l ON l.sales_id = a.sales_id
GROUP BY ALL
