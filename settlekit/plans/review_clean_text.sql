-- uses: review_rows
-- Letters only, lower case, stopwords removed, single-spaced.
SELECT capture_id, pos, array_to_string(list_filter(string_split_regex(trim(lower(regexp_replace(text, '[^A-Za-z]', ' ', 'g'))), ' +'),
  lambda w: w <> '' AND NOT list_contains(['a','an','and','are','as','at','be','been','but','by','for','from','had','has','have','i','in',
  'is','it','its','me','my','not','of','on','or','so','that','the','this','to','very','was','were','with'], w)), ' ') AS clean
FROM review_rows
