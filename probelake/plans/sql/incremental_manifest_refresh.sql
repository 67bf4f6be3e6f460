WITH {{wanted}},
c AS (
  SELECT DISTINCT substr(key, 18, 9) AS shard, key FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/2024-')
    AND EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(key, 18), w.test_name))
)
SELECT shard, key FROM c
WHERE NOT EXISTS (SELECT 1 FROM key_manifests m WHERE m.shard = c.shard AND m.key = c.key)
