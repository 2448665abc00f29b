-- uses: review_rows, review_clean_text
-- Three rows per capture: each sentiment class's clean texts joined in position order, or NoSentiments.
WITH r AS (
  SELECT r.capture_id, r.pos, c.clean,
         CASE WHEN floor(r.rating) IN (1, 2) THEN 'negative' WHEN floor(r.rating) = 3 THEN 'neutral'
              WHEN floor(r.rating) IN (4, 5) THEN 'positive' END AS sentiment
  FROM review_rows r JOIN review_clean_text c ON c.capture_id = r.capture_id AND c.pos = r.pos
), grid AS (
  SELECT capture_id, s.sentiment FROM product_records, (VALUES ('positive'), ('neutral'), ('negative')) s(sentiment)
), agg AS (
  SELECT g.capture_id, g.sentiment, count(r.pos) AS reviews,
         coalesce(string_agg(CASE WHEN r.clean <> '' THEN r.clean END, ' ' ORDER BY r.pos), '') AS joined
  FROM grid g LEFT JOIN r ON r.capture_id = g.capture_id AND r.sentiment = g.sentiment
  GROUP BY g.capture_id, g.sentiment
)
SELECT capture_id, sentiment, CASE WHEN joined = '' THEN 'NoSentiments' ELSE joined END AS text, reviews FROM agg
