WITH {{base}}, {{wanted}},
keys AS (SELECT DISTINCT key FROM key_manifests),
status AS (
  SELECT k.key, EXISTS (SELECT 1 FROM archive_objects a WHERE a.key = k.key) AS listed FROM keys k
),
per_obj AS (
  SELECT object_key, count(*) AS n FROM base
  WHERE test_name IN (SELECT test_name FROM wanted) GROUP BY object_key
)
SELECT count(*) FILTER (WHERE listed)::BIGINT AS keys_read,
       count(*) FILTER (WHERE NOT listed)::BIGINT AS keys_missing,
       coalesce(sum(n) FILTER (WHERE listed), 0)::BIGINT AS row_count
FROM status LEFT JOIN per_obj ON per_obj.object_key = status.key
