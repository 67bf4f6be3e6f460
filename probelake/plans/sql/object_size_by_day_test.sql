WITH o AS (
  SELECT split_part(substr(key, 18), '/', 1) AS d, split_part(substr(key, 18), '/', 2) AS name, size_bytes
  FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/') AND regexp_full_match(substr(key, 18), '[^/]*/[^/]*')
)
SELECT CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS folder_date,
       CASE WHEN len(string_split(name, '-')) >= 5 THEN string_split(name, '-')[4] END AS key_test,
       count(*)::BIGINT AS objects, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes)::BIGINT AS max_bytes,
       count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS zero_byte_objects
FROM o GROUP BY 1, 2
