WITH links AS (
  SELECT capture_id, iso_code, unnest(page_links) AS link FROM product_records),
named AS (
  SELECT capture_id, iso_code AS country_iso, 'amazon' AS channel, regexp_extract(link, '/dp/([^/]*)/', 1) AS item_id FROM links
  UNION ALL
  SELECT capture_id, iso_code, 'flipkart', regexp_extract(link, '[?&]pid=([^&]*)', 1) FROM links),
known AS (
  SELECT country_iso, channel, item_id, capture_id, NULL::TIMESTAMP AS fetched_at FROM named WHERE item_id <> ''
  UNION ALL
  SELECT iso_code, channel, asin, NULL, fetched_at FROM product_records WHERE asin IS NOT NULL),
products AS (
  SELECT country_iso, channel, item_id, max(fetched_at) AS last_fetched, count(DISTINCT capture_id) AS linked_by FROM known GROUP BY ALL)
SELECT country_iso, channel, item_id, CASE WHEN last_fetched IS NULL THEN 'new' ELSE 'stale' END AS state, last_fetched, linked_by
FROM products WHERE last_fetched IS NULL OR last_fetched < TIMESTAMP '2022-07-01' - INTERVAL 30 DAY
