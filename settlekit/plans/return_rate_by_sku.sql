-- Units sold and returned per tenant and cleaned SKU from deduplicated report lines.
WITH d AS (SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at) FROM fk_sales_report),
k AS (SELECT *, regexp_replace(regexp_replace(sku, 'SKU:|"', '', 'g'), '^\s+|\s+$', '', 'g') AS sku_key FROM d
      WHERE event_sub_type IN ('Sale', 'Return')),
a AS (
  SELECT tenant_id, sku_key AS sku,
    CAST(coalesce(sum(abs(item_quantity)) FILTER (WHERE event_sub_type = 'Sale'), 0) AS BIGINT) AS sold_units,
    CAST(coalesce(sum(abs(item_quantity)) FILTER (WHERE event_sub_type = 'Return'), 0) AS BIGINT) AS returned_units
  FROM k GROUP BY ALL
)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM a
