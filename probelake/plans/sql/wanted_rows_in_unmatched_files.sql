WITH {{base}}, {{wanted}},
rejected AS (
  SELECT key FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/')
    AND NOT EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name))
)
SELECT b.object_key, count(*)::BIGINT AS wanted_rows
FROM base b JOIN rejected r ON r.key = b.object_key
WHERE b.test_name IN (SELECT test_name FROM wanted)
GROUP BY b.object_key
