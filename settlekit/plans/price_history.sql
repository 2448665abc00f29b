-- uses: product_fields
-- Price trend per product and country over all captures.
WITH c AS (SELECT p.asin, p.iso_code, p.fetched_at, p.capture_id, f.price FROM product_records p JOIN product_fields f USING (capture_id)),
latest AS (
  SELECT asin, iso_code, price AS latest_price FROM c WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asin, iso_code ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT c.asin, c.iso_code, count(*) AS captures, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       any_value(l.latest_price) AS latest_price, min(price) AS min_price, max(price) AS max_price
FROM c LEFT JOIN latest l ON l.asin = c.asin AND l.iso_code = c.iso_code
GROUP BY c.asin, c.iso_code
