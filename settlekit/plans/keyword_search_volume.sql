-- uses: keyword_batches
WITH keywords AS (SELECT batch, unnest(keywords) AS keyword FROM keyword_batches),
answers AS (
  SELECT * FROM (
    SELECT lower(trim(keyword, E' \t\n\r')) AS answered, volume_month, search_volume,
           row_number() OVER (PARTITION BY lower(trim(keyword, E' \t\n\r')), volume_month
                              ORDER BY received_at DESC NULLS LAST, pull_id DESC NULLS LAST, search_volume DESC NULLS LAST) AS pick
    FROM search_volumes WHERE volume_month IS NOT NULL) WHERE pick = 1)
SELECT batch, keyword, volume_month, search_volume FROM keywords LEFT JOIN answers ON answered = keyword
