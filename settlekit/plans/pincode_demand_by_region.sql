-- Orders and ledger value by destination region and state through the pincode directory.
WITH pin AS (
  SELECT pincode, flipkart_region AS region, statename FROM pincode_map
  QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY office_name ASC NULLS FIRST,
                             district ASC NULLS FIRST, flipkart_region ASC NULLS FIRST) = 1
), r AS (
  SELECT l.tenant_id, l.order_id, l.grand_total,
         CASE WHEN p.pincode IS NULL THEN 'unknown' ELSE coalesce(p.region, 'unknown') END AS region,
         CASE WHEN p.pincode IS NULL THEN 'unknown' ELSE upper(regexp_replace(p.statename, '^\s+|\s+$', '', 'g')) END AS state
  FROM ledger_sales l LEFT JOIN pin p ON p.pincode = trim(l.pin_code)
)
SELECT region, state, count(DISTINCT (tenant_id, order_id)) AS orders, count(*) AS rows, sum(grand_total) AS gross
FROM r GROUP BY ALL
