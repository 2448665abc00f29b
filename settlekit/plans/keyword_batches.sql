-- uses: product_fields
-- Distinct brand keywords, sorted, in batches of 700.
WITH k AS (SELECT DISTINCT lower(trim(brand)) AS keyword FROM product_fields WHERE brand IS NOT NULL AND trim(brand) <> ''),
n AS (SELECT keyword, row_number() OVER (ORDER BY keyword) AS rn FROM k)
SELECT CAST(floor((rn - 1) / 700) AS INTEGER) AS batch, list(keyword ORDER BY keyword) AS keywords,
       CAST(count(*) AS INTEGER) AS size
FROM n GROUP BY ALL
