WITH lb AS (
  SELECT object_key AS key, sum(octet_length(encode(line)) + 1)::BIGINT AS line_bytes FROM measurement_lines GROUP BY 1
), keys AS (
  SELECT key FROM archive_objects WHERE starts_with(key, 'autoclaved/jsonl/')
  UNION SELECT key FROM lb
)
SELECT k.key,
       CASE WHEN a.key IS NULL THEN 'unlisted'
            WHEN a.size_bytes = 0 AND lb.key IS NULL THEN 'empty'
            WHEN a.size_bytes > 0 AND lb.key IS NULL THEN 'no_lines'
            WHEN a.size_bytes = coalesce(lb.line_bytes, 0) THEN 'match'
            ELSE 'size_mismatch' END AS status,
       a.size_bytes::BIGINT AS listed_bytes,
       coalesce(lb.line_bytes, 0)::BIGINT AS line_bytes
FROM keys k LEFT JOIN archive_objects a ON a.key = k.key LEFT JOIN lb ON lb.key = k.key
