-- Cleaned scalar fields of every product capture.
WITH c AS (
  SELECT *, list_filter(list_transform(string_split_regex(breadcrumb_text, '\r?\n'),
                                       lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: length(x) > 2) AS crumbs,
         regexp_extract(brand_text, '^\s*Visit the (.*) Store\s*$', 1) AS visit,
         regexp_extract(brand_text, '^\s*Brand:(.*)$', 1) AS brand_kw
  FROM product_records
)
SELECT capture_id,
  trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g')) AS title,
  TRY_CAST(nullif(regexp_replace(price_text, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,2)) AS price,
  TRY_CAST(nullif(regexp_replace(mrp_text, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,2)) AS mrp,
  regexp_replace(regexp_replace(seller_text, '[^A-Za-z\-+\s]', '', 'g'), '^\s+|\s+$', '', 'g') AS seller,
  regexp_replace(CASE WHEN visit <> '' THEN visit WHEN brand_kw <> '' THEN brand_kw ELSE brand_text END,
                 '^\s+|\s+$', '', 'g') AS brand,
  crumbs[1] AS category, crumbs[2] AS sub_category,
  list_filter(string_split(bullet_text, chr(10)), lambda x: x <> '' AND x NOT IN ('›', 'See more product details')) AS bullets,
  TRY_CAST(nullif(regexp_replace(rating_count_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS ratings_count,
  TRY_CAST(nullif(regexp_extract(rating_avg_text, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS rating_avg
FROM c
