-- Captures numbered per country by capture_id, pages of one row.
SELECT iso_code, CAST(ceil(rn / 1.0) AS BIGINT) AS page, rn AS row_number, capture_id, page_url
FROM (SELECT iso_code, capture_id, page_url, row_number() OVER (PARTITION BY iso_code ORDER BY capture_id) AS rn
      FROM product_records)
