-- Pincodes whose directory rows disagree on district or region.
WITH n AS (SELECT pincode, lower(regexp_replace(district, '^\s+|\s+$', '', 'g')) AS d,
                  lower(regexp_replace(flipkart_region, '^\s+|\s+$', '', 'g')) AS r FROM pincode_map),
a AS (
  SELECT pincode, coalesce(list_sort(list_distinct(list(d) FILTER (WHERE d IS NOT NULL))), []) AS districts,
         coalesce(list_sort(list_distinct(list(r) FILTER (WHERE r IS NOT NULL))), []) AS regions, count(*) AS office_rows
  FROM n GROUP BY pincode
)
SELECT * FROM a WHERE len(districts) > 1 OR len(regions) > 1
