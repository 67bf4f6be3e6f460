WITH {{base}},
ids AS (
  SELECT DISTINCT
         CASE WHEN starts_with(object_key, 'autoclaved/jsonl/')
                   AND regexp_full_match(split_part(substr(object_key, 18), '/', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND strpos(substr(object_key, 18), '/') > 0
              THEN try_strptime(split_part(substr(object_key, 18), '/', 1), '%Y-%m-%d')::DATE END AS folder_date,
         id
  FROM base WHERE id IS NOT NULL
),
stored AS (SELECT DISTINCT id FROM measurements WHERE id IS NOT NULL)
SELECT folder_date, count(*)::BIGINT AS landing_ids,
       count(*) FILTER (WHERE s.id IS NOT NULL)::BIGINT AS stored,
       count(*) FILTER (WHERE s.id IS NULL)::BIGINT AS pending
FROM ids LEFT JOIN stored s USING (id)
GROUP BY folder_date
