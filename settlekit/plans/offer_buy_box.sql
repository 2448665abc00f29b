-- uses: product_fields
-- One row per capture and competing offer (first offer dropped for IN), with buy-box flag.
WITH z AS (
  SELECT p.capture_id, p.iso_code, f.seller AS page_seller, p.offer_sellers, p.offer_prices, p.offer_rating_counts,
         greatest(len(p.offer_sellers), len(p.offer_prices), len(p.offer_rating_counts)) AS n
  FROM product_records p JOIN product_fields f ON f.capture_id = p.capture_id
), u AS (
  SELECT *, unnest(generate_series(CASE WHEN iso_code = 'IN' THEN 2 ELSE 1 END, n)) AS i FROM z WHERE n > 0
), o AS (
  SELECT capture_id, CAST(i - CASE WHEN iso_code = 'IN' THEN 1 ELSE 0 END AS INTEGER) AS pos, page_seller,
         trim(offer_sellers[i]) AS seller, offer_prices[i] AS p, offer_rating_counts[i] AS r FROM u
)
SELECT capture_id, pos, seller,
  TRY_CAST(nullif(regexp_replace(p, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,2)) AS price,
  TRY_CAST(nullif(regexp_replace(r, '[^0-9]', '', 'g'), '') AS BIGINT) AS rating_count,
  CASE WHEN page_seller IS NULL OR page_seller = '' OR seller IS NULL OR seller = '' THEN 0
       WHEN contains(seller, page_seller) THEN 1 ELSE 0 END AS buy_box
FROM o
