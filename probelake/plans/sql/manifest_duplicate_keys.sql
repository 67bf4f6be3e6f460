WITH k AS (SELECT shard, key, count(*) AS n FROM key_manifests GROUP BY 1, 2)
SELECT shard, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys, max(n)::BIGINT AS max_copies
FROM k GROUP BY shard
