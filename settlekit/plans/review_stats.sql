-- uses: review_rows
-- Per capture review count, average text length and rating, and counts per sentiment class.
SELECT p.capture_id, count(r.pos) AS reviews_count, avg(length(r.text)) AS avg_length, avg(r.rating) AS avg_rating,
  count(*) FILTER (WHERE floor(r.rating) IN (4, 5)) AS positive,
  count(*) FILTER (WHERE floor(r.rating) = 3) AS neutral,
  count(*) FILTER (WHERE floor(r.rating) IN (1, 2)) AS negative
FROM product_records p LEFT JOIN review_rows r ON r.capture_id = p.capture_id
GROUP BY p.capture_id
