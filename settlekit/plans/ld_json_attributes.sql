-- Name, brand, offer price and attribute count from each capture's linked-data JSON.
WITH v AS (SELECT capture_id, CAST(ld_json AS JSON) AS j FROM product_records WHERE json_valid(ld_json)),
n AS (SELECT capture_id, CASE WHEN json_type(j) = 'ARRAY' THEN j -> 0 ELSE j END AS node FROM v)
SELECT capture_id, node ->> 'name' AS ld_name, node ->> '$.brand.name' AS ld_brand,
       TRY_CAST(node ->> '$.offers.price' AS DECIMAL(18,2)) AS ld_price,
       CAST(coalesce(json_array_length(node, '$.attributes'), 0) AS INTEGER) AS ld_attributes
FROM n
