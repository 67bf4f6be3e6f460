SELECT shard, key, count(*)::BIGINT AS written FROM key_manifests m
WHERE NOT EXISTS (SELECT 1 FROM archive_objects a WHERE a.key = m.key)
GROUP BY shard, key
