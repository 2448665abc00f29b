-- One row per capture, gallery image and main-size entry.
WITH g AS (
  SELECT capture_id, CAST(gallery_json AS JSON) AS j FROM product_records
  WHERE json_valid(gallery_json) AND json_type(CAST(gallery_json AS JSON)) = 'ARRAY'
), imgs AS (
  SELECT capture_id, unnest(generate_series(1, CAST(json_array_length(j) AS BIGINT))) AS image_pos, j FROM g
), one AS (SELECT capture_id, image_pos, j -> (image_pos - 1) AS img FROM imgs),
fields AS (
  SELECT capture_id, image_pos, img ->> 'variant' AS variant, img ->> 'hiRes' AS hi_res, img ->> 'thumb' AS thumb,
         img ->> 'large' AS large, CAST(img -> 'main' AS MAP(VARCHAR, INTEGER[])) AS main
  FROM one WHERE json_type(img) = 'OBJECT'
), exploded AS (
  SELECT capture_id, image_pos, variant, hi_res, thumb, large, main,
         unnest(CASE WHEN len(coalesce(map_keys(main), [])) = 0 THEN [NULL] ELSE map_keys(main) END) AS main_url
  FROM fields
)
SELECT capture_id, CAST(image_pos AS INTEGER) AS image_pos, variant, hi_res, thumb, large, main_url,
       main[main_url][1] AS width, main[main_url][2] AS height
FROM exploded
