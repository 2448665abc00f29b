-- Applicable zone of every ledger row from store pickup pincode and customer pincode.
WITH ch AS (
  SELECT tenant_id, store_id, pickup_pincode FROM seller_channels
  QUALIFY row_number() OVER (PARTITION BY tenant_id, store_id ORDER BY channel_id) = 1
), pin AS (
  SELECT pincode, district, flipkart_region AS region FROM pincode_map
  QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY office_name ASC NULLS FIRST,
                             district ASC NULLS FIRST, flipkart_region ASC NULLS FIRST) = 1
), r AS (
  SELECT l.sales_id, ch.pickup_pincode AS source_pincode, trim(l.pin_code) AS destination_pincode
  FROM ledger_sales l LEFT JOIN ch ON ch.tenant_id = l.tenant_id AND ch.store_id = l.sellerId
)
SELECT r.sales_id, r.source_pincode, r.destination_pincode,
  CASE WHEN s.pincode IS NULL THEN NULL
       WHEN s.district IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.district END) THEN 'Local'
       WHEN s.region IS NOT DISTINCT FROM (CASE WHEN d.pincode IS NULL THEN '' ELSE d.region END) THEN 'Zonal'
       ELSE 'National' END AS applicable_zone,
  CASE WHEN s.pincode IS NULL THEN 'source pincode unknown' END AS error_reason
FROM r LEFT JOIN pin s ON s.pincode = r.source_pincode LEFT JOIN pin d ON d.pincode = r.destination_pincode
