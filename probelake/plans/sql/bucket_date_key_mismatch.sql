WITH {{base}},
r AS (
  SELECT CASE WHEN starts_with(object_key, 'autoclaved/jsonl/')
                   AND regexp_full_match(split_part(substr(object_key, 18), '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND strpos(substr(object_key, 18), '/') > 0
              THEN try_strptime(split_part(substr(object_key, 18), '/', 1), '%Y-%m-%d')::DATE END AS folder_date,
         bucket_date
  FROM base
)
SELECT folder_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE bucket_date = folder_date)::BIGINT AS matching,
       count(*) FILTER (WHERE bucket_date IS NOT NULL AND bucket_date <> folder_date)::BIGINT AS differing,
       count(*) FILTER (WHERE bucket_date IS NULL)::BIGINT AS null_date
FROM r GROUP BY folder_date
