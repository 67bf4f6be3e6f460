SELECT s.shard, a.key
FROM prefix_shards s JOIN archive_objects a ON starts_with(a.key, s.prefix_root || s.shard)
