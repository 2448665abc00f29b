-- Captures per country and those whose page address matches '%/dp/%'.
SELECT iso_code, count(*) AS captures, count(*) FILTER (WHERE page_url LIKE '%/dp/%') AS matching
FROM product_records GROUP BY iso_code
