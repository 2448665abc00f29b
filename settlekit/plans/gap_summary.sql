-- uses: _amazon_audit_rows, _flipkart_audit_rows
-- Fee gap totals per marketplace, recomputed zone and tier over both audits.
SELECT marketplace, applicable_zone, tier, count(*) AS orders, sum(gap) AS total_gap,
       count(*) FILTER (WHERE gap > 0) AS overcharged, sum(applied_fee) AS total_applied
FROM (SELECT * FROM _amazon_audit_rows UNION ALL SELECT * FROM _flipkart_audit_rows)
GROUP BY ALL
