WITH items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, "sellerId", order_item_id ORDER BY sales_id) AS pick
    FROM ledger_sales WHERE sale_status = 'Delivered' AND order_item_id IS NOT NULL) WHERE pick = 1),
charges AS (
  SELECT payment_id, max(coalesce(collection_fee, 0) + coalesce(fixed_fee, 0)) AS charged FROM settlement_charges GROUP BY ALL),
lines AS (
  SELECT p.store_id, p.order_item_id, -sum(
    CASE WHEN regexp_matches(p.extra_details, 's:8:"Commsion";a:\d+:\{')
         THEN round(coalesce(list_sum(list_transform(regexp_extract_all(
                regexp_extract(p.extra_details, 's:8:"Commsion";a:\d+:\{([^}]*)\}', 1),
                '";(?:d:|i:|s:\d+:")(-?[0-9.]+)', 1), lambda n: CAST(n AS DECIMAL(18,6)))), 0), 2)
         ELSE coalesce(p.shipping_fee, 0) + coalesce(c.charged, 0) END) AS fee
  FROM payment_records p LEFT JOIN charges c ON c.payment_id = p.payment_id GROUP BY ALL),
totals AS (
  SELECT i.tenant_id, trim(i.sku_code, E' \t\n\r') AS sku, strftime(i.sale_date, '%Y_%m') AS month_key, count(*) AS delivered,
         count(l.order_item_id) AS settled, coalesce(sum(i.grand_total) FILTER (l.order_item_id IS NOT NULL), 0) AS gross, coalesce(sum(l.fee), 0) AS fees
  FROM items i LEFT JOIN lines l ON l.store_id = i."sellerId" AND l.order_item_id = i.order_item_id GROUP BY ALL)
SELECT tenant_id, sku, month_key, delivered, settled, gross, fees, gross - fees AS net,
       CASE WHEN gross <> 0 THEN CAST(fees AS DOUBLE) / CAST(gross AS DOUBLE) END AS fee_share
FROM totals
