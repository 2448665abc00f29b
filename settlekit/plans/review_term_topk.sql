-- uses: review_rows, review_clean_text
-- Ten most frequent words per capture and sentiment class, ties by word.
WITH r AS (
  SELECT r.capture_id, c.clean,
         CASE WHEN floor(r.rating) IN (1, 2) THEN 'negative' WHEN floor(r.rating) = 3 THEN 'neutral'
              WHEN floor(r.rating) IN (4, 5) THEN 'positive' END AS sentiment
  FROM review_rows r JOIN review_clean_text c ON c.capture_id = r.capture_id AND c.pos = r.pos
), w AS (SELECT capture_id, sentiment, unnest(string_split(clean, ' ')) AS term FROM r WHERE sentiment IS NOT NULL),
counts AS (SELECT capture_id, sentiment, term, count(*) AS count FROM w WHERE term <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY capture_id, sentiment ORDER BY count DESC, term ASC) AS rank FROM counts)
SELECT capture_id, sentiment, CAST(rank AS INTEGER) AS rank, term, count FROM ranked WHERE rank <= 10
