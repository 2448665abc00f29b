-- Amazon shipping fee audit rows over the whole period, with each row's tier and settlement line.
WITH stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) = 'amazon'),
pay AS (
  SELECT store_id, order_id, payment_id, extra_details FROM payment_records WHERE extra_details IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, order_id ORDER BY payment_id) = 1
), l AS (
  SELECT l.*, pay.payment_id, pay.extra_details FROM ledger_sales l
  JOIN pay ON pay.store_id = l.sellerId AND pay.order_id = l.order_id
  WHERE l.sale_date >= TIMESTAMP '2020-07-01 00:00:00'
    AND coalesce(TRY_CAST(trim(l.pin_code) AS BIGINT), 0) <> 0
    AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
  QUALIFY row_number() OVER (PARTITION BY l.tenant_id, l.order_id ORDER BY l.order_item_id ASC NULLS LAST, l.sales_id) = 1
), ch AS (
  SELECT tenant_id, store_id, pickup_pincode FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
), pin AS (
  SELECT pincode, district, flipkart_region AS region FROM pincode_map
  QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY office_name ASC NULLS FIRST,
                             district ASC NULLS FIRST, flipkart_region ASC NULLS FIRST) = 1
), p AS (
  SELECT tenant_id, code, length, breadth, height, weight FROM catalog_products
  QUALIFY row_number() OVER (PARTITION BY tenant_id, code ORDER BY product_id) = 1
), t AS (SELECT store_id, start_date, end_date, lower(trim(tier)) AS tier FROM seller_tiers),
tc AS (
  SELECT l.sales_id, t.tier FROM l
  JOIN t ON t.store_id = l.sellerId AND t.start_date <= CAST(l.sale_date AS DATE) AND CAST(l.sale_date AS DATE) <= t.end_date
  QUALIFY row_number() OVER (PARTITION BY l.sales_id ORDER BY t.start_date DESC, t.tier ASC) = 1
), x AS (
  SELECT l.*,
    CASE WHEN s.pincode IS NULL THEN NULL
         WHEN s.district IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.district END) THEN 'Local'
         WHEN s.region IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.region END) THEN 'Zonal'
         ELSE 'National' END AS zone,
    CASE WHEN l.total_items IS NULL OR coalesce(l.weight, 0) = 0 OR coalesce(l.shipment_length, 0) = 0
           OR coalesce(l.shipment_breadth, 0) = 0 OR coalesce(l.shipment_height, 0) = 0 THEN NULL
         ELSE 0.5 * ceil(2 * greatest(l.weight / 1000.0, l.shipment_length * l.shipment_breadth * l.shipment_height / 5000.0)) END AS applied_w,
    CASE WHEN l.total_items IS NULL OR p.code IS NULL OR coalesce(p.length, 0) = 0 OR coalesce(p.breadth, 0) = 0
           OR coalesce(p.height, 0) = 0 THEN NULL
         ELSE 0.5 * ceil(2 * greatest(p.length * p.breadth * p.height / 5000.0,
                                      CASE WHEN coalesce(p.weight, 0) = 0 THEN 0.0 ELSE p.weight END)) * l.total_items END AS applicable_w,
    CASE coalesce(tc.tier, 'bronze') WHEN 'bronze' THEN 1.0 WHEN 'gold' THEN 0.8 ELSE 0.9 END AS mult,
    coalesce(tc.tier, 'bronze') AS tier,
    CASE WHEN l.extra_details IS NULL THEN NULL ELSE coalesce(abs(TRY_CAST(nullif(regexp_extract(
      regexp_extract(l.extra_details, 's:8:"Commsion";a:\d+:\{([^}]*)\}', 1),
      's:\d+:"FBA Weight Handling Fee";(?:d:|i:|s:\d+:")(-?[0-9]+(?:\.[0-9]*)?)', 1), '') AS DOUBLE)), 0.0) END AS applied_fee
  FROM l
  LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
  LEFT JOIN pin s ON s.pincode = ch.pickup_pincode
  LEFT JOIN pin d ON d.pincode = trim(l.pin_code)
  LEFT JOIN p ON p.tenant_id = l.tenant_id AND p.code = l.sku_code
  LEFT JOIN tc ON tc.sales_id = l.sales_id
), f AS (
  SELECT x.*,
    CASE WHEN coalesce(applicable_w, 0) <> 0 THEN applicable_w WHEN coalesce(applied_w, 0) <> 0 THEN applied_w END AS fw,
    CASE zone WHEN 'Local' THEN 38 WHEN 'Zonal' THEN 48 WHEN 'National' THEN 69 END AS l0,
    CASE zone WHEN 'Local' THEN 16 WHEN 'Zonal' THEN 21 WHEN 'National' THEN 26 END AS l1,
    CASE zone WHEN 'Local' THEN 13 WHEN 'Zonal' THEN 18 WHEN 'National' THEN 24 END AS l2,
    CASE zone WHEN 'Local' THEN 10 WHEN 'Zonal' THEN 11 WHEN 'National' THEN 17 END AS l3
  FROM x
), g AS (
  SELECT f.*, CASE WHEN zone IS NULL THEN NULL ELSE round((
      CASE WHEN coalesce(fw, 0) > 0 THEN l0 ELSE 0 END + CASE WHEN coalesce(fw, 0) > 0.5 THEN l1 ELSE 0 END
    + CASE WHEN coalesce(fw, 0) > 1 THEN 4 * l2 ELSE 0 END
    + CASE WHEN coalesce(fw, 0) > 5 THEN l3 * ceil(fw - 5) ELSE 0 END) * mult, 2) END AS applicable_fee
  FROM f
)
SELECT tenant_id, order_id, order_item_id AS item_id, 'amazon' AS marketplace, whid AS warehouse,
       shipping_zone AS applied_zone, zone AS applicable_zone, applied_fee, applicable_fee,
       applied_fee - applicable_fee AS gap, sale_status, CAST(sale_date AS DATE) AS order_date,
       applied_w AS applied_weight, applicable_w AS applicable_weight, 'Shipping Fee' AS reco_head,
       CASE WHEN zone IS NULL THEN 'source pincode unknown' END AS error_reason, tier, payment_id, sales_id
FROM g
