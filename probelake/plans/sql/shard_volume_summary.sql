WITH {{wanted}},
tagged AS (
  SELECT s.shard, a.key, a.size_bytes,
         EXISTS (SELECT 1 FROM wanted w WHERE contains(substr(a.key, length(s.prefix_root) + 1), w.test_name)) AS is_wanted
  FROM prefix_shards s JOIN archive_objects a ON starts_with(a.key, s.prefix_root || s.shard)
)
SELECT s.shard,
       count(t.key)::BIGINT AS objects,
       coalesce(sum(t.size_bytes), 0)::BIGINT AS total_bytes,
       count(t.key) FILTER (WHERE t.size_bytes = 0)::BIGINT AS empty_objects,
       count(t.key) FILTER (WHERE t.is_wanted)::BIGINT AS wanted_objects,
       coalesce(sum(t.size_bytes) FILTER (WHERE t.is_wanted), 0)::BIGINT AS wanted_bytes
FROM (SELECT DISTINCT shard FROM prefix_shards) s LEFT JOIN tagged t ON t.shard = s.shard
GROUP BY s.shard
