WITH {{base}}, {{wanted}},
selected AS (
  SELECT key FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/2024-')
    AND EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name))
)
SELECT count(*)::BIGINT AS row_count
FROM base JOIN selected ON base.object_key = selected.key
WHERE base.test_name IN (SELECT test_name FROM wanted)
