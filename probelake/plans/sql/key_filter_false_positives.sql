WITH {{base}}, {{wanted}},
selected AS (
  SELECT key FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/')
    AND EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name))
), rows AS (
  SELECT b.object_key, b.test_name FROM base b JOIN selected s ON s.key = b.object_key
  WHERE b.test_name IS NULL OR b.test_name NOT IN (SELECT test_name FROM wanted)
)
SELECT CASE WHEN len(string_split(regexp_extract(object_key, '[^/]*$'), '-')) >= 5
            THEN string_split(regexp_extract(object_key, '[^/]*$'), '-')[4] END AS key_test,
       test_name AS row_test, count(*)::BIGINT AS rows
FROM rows GROUP BY 1, 2
