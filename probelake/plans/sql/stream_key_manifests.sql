WITH {{wanted}}
SELECT DISTINCT substr(key, 18, 9) AS shard, key FROM archive_objects
WHERE starts_with(key, 'autoclaved/jsonl/')
  AND EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name))
