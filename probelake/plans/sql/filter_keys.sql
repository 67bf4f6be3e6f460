WITH {{wanted}}
SELECT key FROM archive_objects
WHERE starts_with(key, 'autoclaved/jsonl/')
  AND (NOT EXISTS (SELECT 1 FROM wanted)
       OR EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name)))
