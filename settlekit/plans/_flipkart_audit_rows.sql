-- Flipkart shipping fee audit rows over the whole period, with each row's tier and settlement line.
WITH stores AS (SELECT DISTINCT tenant_id, store_id FROM seller_channels WHERE lower(channel_type) = 'flipkart'),
pay AS (
  SELECT store_id, order_item_id, payment_id, extra_details, shipping_fee FROM payment_records WHERE extra_details IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, order_item_id ORDER BY payment_id) = 1
), ch AS (
  SELECT tenant_id, store_id, pickup_pincode FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
), wh AS (SELECT store_id, min(postal_code) AS wh_postal FROM channel_warehouses WHERE postal_code IS NOT NULL GROUP BY store_id),
base AS (
  SELECT l.*, pay.payment_id, pay.extra_details, pay.shipping_fee, wh.wh_postal, ch.pickup_pincode,
         (l.whid IS NULL AND wh.wh_postal IS NOT NULL) AS from_wh
  FROM ledger_sales l
  JOIN pay ON pay.store_id = l.sellerId AND pay.order_item_id = l.order_item_id
  LEFT JOIN wh ON wh.store_id = l.sellerId
  LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
  WHERE l.sale_date >= TIMESTAMP '2020-07-01 00:00:00'
    AND coalesce(TRY_CAST(trim(l.pin_code) AS BIGINT), 0) <> 0 AND l.shipment_length IS NOT NULL
    AND EXISTS (SELECT 1 FROM stores s WHERE s.tenant_id = l.tenant_id AND s.store_id = l.sellerId)
), flag AS (SELECT count(*) FILTER (WHERE from_wh) > 0 AS f FROM base),
l AS (
  SELECT base.*, CASE WHEN flag.f THEN wh_postal ELSE pickup_pincode END AS source
  FROM base, flag WHERE NOT flag.f OR from_wh
  QUALIFY row_number() OVER (PARTITION BY tenant_id, order_item_id ORDER BY sales_id) = 1
), l2 AS (
  SELECT *, coalesce(regexp_extract(extra_details, 'Shipping Zone[^\n]*(National|Local|Zonal)', 1), '') AS applied_zone,
         CAST(CAST(coalesce(abs(shipping_fee), 0) AS DECIMAL(18,2)) AS DOUBLE) AS applied_fee
  FROM l
), l3 AS (SELECT * FROM l2 WHERE applied_zone <> '' AND applied_fee <> 0),
pin AS (
  SELECT pincode, district, flipkart_region AS region FROM pincode_map
  QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY office_name ASC NULLS FIRST,
                             district ASC NULLS FIRST, flipkart_region ASC NULLS FIRST) = 1
), p AS (
  SELECT tenant_id, code, length, breadth, height, weight FROM catalog_products
  QUALIFY row_number() OVER (PARTITION BY tenant_id, code ORDER BY product_id) = 1
), t AS (SELECT store_id, start_date, end_date, lower(trim(tier)) AS tier FROM seller_tiers),
tc AS (
  SELECT l3.sales_id, t.tier FROM l3
  JOIN t ON t.store_id = l3.sellerId AND t.start_date <= CAST(l3.sale_date AS DATE) AND CAST(l3.sale_date AS DATE) <= t.end_date
  QUALIFY row_number() OVER (PARTITION BY l3.sales_id ORDER BY t.start_date DESC, t.tier ASC) = 1
), cards AS (
  SELECT card_id, valid_from, valid_to, CAST(extra_2 AS JSON) AS j FROM rate_cards
  WHERE fee_type = 'shipping_fee' AND json_valid(extra_2) AND json_type(CAST(extra_2 AS JSON)) = 'OBJECT'
), zones AS (
  SELECT card_id, valid_from, valid_to, z.zone,
         map_values(CAST(j -> 'WEIGHT_SLAB' AS MAP(VARCHAR, VARCHAR))) AS labels,
         map_values(CAST(CASE z.zone WHEN 'LOCAL' THEN j -> 'LOCAL' WHEN 'ZONAL' THEN j -> 'ZONAL'
                                     ELSE j -> 'NATIONAL' END AS MAP(VARCHAR, VARCHAR))) AS rates
  FROM cards, (VALUES ('LOCAL'), ('ZONAL'), ('NATIONAL')) z(zone)
), pos AS (
  SELECT *, unnest(generate_series(1, least(len(labels), len(rates)))) AS i FROM zones
  WHERE labels IS NOT NULL AND rates IS NOT NULL
), rows_ AS (
  SELECT card_id, valid_from, valid_to, zone, i - 1 AS slab_pos, labels[i] AS slab_label, TRY_CAST(rates[i] AS INTEGER) AS rate
  FROM pos
), slabs AS (
  SELECT card_id, CASE zone WHEN 'LOCAL' THEN 'Local' WHEN 'ZONAL' THEN 'Zonal' ELSE 'National' END AS zone,
         list(slab_label ORDER BY slab_pos) AS labels, list(rate ORDER BY slab_pos) AS rates
  FROM rows_ WHERE slab_label IS NOT NULL AND rate IS NOT NULL GROUP BY card_id, zone
), valid_cards AS (SELECT DISTINCT card_id, valid_from, valid_to FROM rows_),
cc AS (
  SELECT l3.sales_id, c.card_id FROM l3
  JOIN valid_cards c ON c.valid_from <= CAST(l3.sale_date AS DATE)
                    AND CAST(l3.sale_date AS DATE) <= coalesce(c.valid_to, DATE '2099-12-31')
  QUALIFY row_number() OVER (PARTITION BY l3.sales_id ORDER BY c.valid_from DESC, c.card_id DESC) = 1
), x AS (
  SELECT l3.*, cc.card_id,
    CASE WHEN s.pincode IS NULL THEN NULL
         WHEN s.district IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.district END) THEN 'Local'
         WHEN s.region IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.region END) THEN 'Zonal'
         ELSE 'National' END AS zone,
    CASE WHEN l3.total_items IS NULL OR coalesce(l3.weight, 0) = 0 OR coalesce(l3.shipment_length, 0) = 0
           OR coalesce(l3.shipment_breadth, 0) = 0 OR coalesce(l3.shipment_height, 0) = 0 THEN NULL
         ELSE 0.5 * ceil(2 * greatest(l3.weight, l3.shipment_length * l3.shipment_breadth * l3.shipment_height / 5000.0)) * l3.total_items END AS applied_w,
    CASE WHEN l3.total_items IS NULL OR p.code IS NULL OR coalesce(p.length, 0) = 0 OR coalesce(p.breadth, 0) = 0
           OR coalesce(p.height, 0) = 0 THEN NULL
         ELSE 0.5 * ceil(2 * greatest(p.length * p.breadth * p.height / 5000.0,
                                      CASE WHEN coalesce(p.weight, 0) = 0 THEN 0.0 ELSE p.weight END / 1000.0)) * l3.total_items END AS applicable_w,
    CASE coalesce(tc.tier, 'bronze') WHEN 'bronze' THEN 1.0 WHEN 'gold' THEN 0.8 WHEN 'silver' THEN 0.9 END AS mult,
    coalesce(tc.tier, 'bronze') AS tier
  FROM l3
  LEFT JOIN pin s ON s.pincode = l3.source
  LEFT JOIN pin d ON d.pincode = trim(l3.pin_code)
  LEFT JOIN p ON p.tenant_id = l3.tenant_id AND p.code = l3.sku_code
  LEFT JOIN tc ON tc.sales_id = l3.sales_id
  LEFT JOIN cc ON cc.sales_id = l3.sales_id
), f AS (
  SELECT x.*, sl.labels, sl.rates,
    CASE WHEN coalesce(applicable_w, 0) <> 0 THEN applicable_w WHEN coalesce(applied_w, 0) <> 0 THEN applied_w END AS fw
  FROM x LEFT JOIN slabs sl ON sl.card_id = x.card_id AND sl.zone = x.zone
), g AS (
  SELECT f.*,
    CASE WHEN fw IS NULL THEN 0.0
         WHEN NOT coalesce(list_contains(labels,
              CASE WHEN fw <= 0.5 THEN '0.0-0.5' WHEN fw <= 1.0 THEN '0.5-1.0' WHEN fw <= 1.5 THEN '1.0-1.5'
                   WHEN fw <= 2.0 THEN '1.5-2.0' WHEN fw <= 3.0 THEN '2.0-3.0' WHEN fw <= 12.0 THEN '3.0-12.0'
                   ELSE '>12.0' END), false) THEN NULL
         ELSE rates[1] + CASE WHEN fw > 0.5 THEN rates[2] ELSE 0 END + CASE WHEN fw > 1 THEN rates[3] ELSE 0 END
            + CASE WHEN fw > 1.5 THEN rates[4] ELSE 0 END + CASE WHEN fw > 2 AND fw <= 3 THEN rates[5] ELSE 0 END
            + CASE WHEN fw > 3 THEN 2 * rates[5] ELSE 0 END + CASE WHEN fw > 3 THEN rates[6] * least(fw - 3, 9) ELSE 0 END
            + CASE WHEN fw > 12 THEN 2 * rates[7] * (fw - 12) ELSE 0 END END AS base_fee
  FROM f
), h AS (SELECT g.*, CASE WHEN zone IS NULL THEN NULL ELSE round(base_fee * mult, 2) END AS applicable_fee FROM g)
SELECT tenant_id, order_id, order_item_id AS item_id, 'flipkart' AS marketplace, whid AS warehouse,
       applied_zone, zone AS applicable_zone, applied_fee, applicable_fee, applied_fee - applicable_fee AS gap,
       sale_status, CAST(sale_date AS DATE) AS order_date, applied_w AS applied_weight,
       applicable_w AS applicable_weight, 'Shipping Fee' AS reco_head,
       CASE WHEN zone IS NULL THEN 'source pincode unknown' END AS error_reason, tier, payment_id, sales_id
FROM h
