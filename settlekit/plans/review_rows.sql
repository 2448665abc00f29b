-- One row per capture and review position with parsed date and rating.
WITH p AS (
  SELECT capture_id, CAST(fetched_at AS DATE) AS as_of, review_headings, review_texts, review_dates, review_ratings,
         unnest(generate_series(1, len(review_texts))) AS pos
  FROM product_records
), r AS (
  SELECT capture_id, pos, as_of, review_headings[pos] AS heading, review_texts[pos] AS text,
         review_dates[pos] AS d, review_ratings[pos] AS rt FROM p
), x AS (
  SELECT *, regexp_extract(d, 'Reviewed in India on (\d{1,2} [A-Za-z]+ \d{4})\s*$', 1) AS india,
         regexp_extract(d, 'Reviewed in the United States on ([A-Za-z]+ \d{1,2}, \d{4})\s*$', 1) AS us,
         regexp_extract(d, '^\s*(\d+)\s+\S.*\bago\s*$', 1) AS ago,
         regexp_extract(d, '^\s*([A-Za-z]{3}, \d{4})\s*$', 1) AS mon
  FROM r
)
SELECT capture_id, CAST(pos AS INTEGER) AS pos, heading, text,
  CASE WHEN india <> '' THEN CAST(try_strptime(india, '%d %B %Y') AS DATE)
       WHEN us <> '' THEN CAST(try_strptime(us, '%B %d, %Y') AS DATE)
       WHEN ago <> '' THEN CAST(as_of - to_months(CAST(ago AS INTEGER)) AS DATE)
       WHEN trim(d) = 'Today' THEN as_of
       WHEN mon <> '' THEN CAST(try_strptime(mon, '%b, %Y') AS DATE) END AS review_date,
  TRY_CAST(nullif(regexp_extract(rt, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS rating
FROM x
