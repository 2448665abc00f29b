-- Product ids harvested from captured page links as new listing rows.
WITH l AS (SELECT iso_code AS country_iso, user_id, unnest(page_links) AS link FROM product_records),
ids AS (
  SELECT country_iso, user_id, 'amazon' AS channel, regexp_extract(link, '/dp/([^/]*)/', 1) AS item_id FROM l
  UNION ALL
  SELECT country_iso, user_id, 'flipkart', regexp_extract(link, '[?&]pid=([^&]*)', 1) FROM l
)
SELECT DISTINCT country_iso, channel, item_id, user_id, 0 AS sync_flag, TIMESTAMP '2022-07-01 00:00:00' AS created_date
FROM ids WHERE item_id <> ''
