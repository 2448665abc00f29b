-- Seller tier valid on each ledger row's sale date and both marketplaces' multipliers.
WITH t AS (SELECT store_id, start_date, end_date, lower(trim(tier)) AS tier FROM seller_tiers),
c AS (
  SELECT l.sales_id, t.tier FROM ledger_sales l
  JOIN t ON t.store_id = l.sellerId AND t.start_date <= CAST(l.sale_date AS DATE) AND CAST(l.sale_date AS DATE) <= t.end_date
  QUALIFY row_number() OVER (PARTITION BY l.sales_id ORDER BY t.start_date DESC, t.tier ASC) = 1
), r AS (SELECT l.sales_id, coalesce(c.tier, 'bronze') AS tier FROM ledger_sales l LEFT JOIN c ON c.sales_id = l.sales_id)
SELECT sales_id, tier,
  CASE tier WHEN 'bronze' THEN 1.0 WHEN 'gold' THEN 0.8 ELSE 0.9 END AS az_multiplier,
  CASE tier WHEN 'bronze' THEN 1.0 WHEN 'gold' THEN 0.8 WHEN 'silver' THEN 0.9 END AS fk_multiplier
FROM r
