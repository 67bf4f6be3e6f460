WITH {{wanted}}
SELECT s.shard, a.key
FROM prefix_shards s JOIN archive_objects a ON starts_with(a.key, s.prefix_root || s.shard)
WHERE EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(a.key, length(s.prefix_root) + 1), w.test_name))
