WITH kw AS (SELECT DISTINCT glob_keyword AS keyword FROM test_catalog WHERE glob_keyword IS NOT NULL),
o AS (
  SELECT key, split_part(substr(key, 18), '/', 1) AS d, split_part(substr(key, 18), '/', 2) AS name
  FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/') AND regexp_full_match(substr(key, 18), '[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]*')
    AND try_strptime(split_part(substr(key, 18), '/', 1), '%Y-%m-%d') IS NOT NULL
),
m AS (
  SELECT o.key, o.d::DATE AS folder_date, kw.keyword,
         starts_with(o.name, replace(o.d, '-', '') || 'T') AND length(o.name) >= 13 AS kept
  FROM o JOIN kw ON regexp_full_match(o.name, '[^/]*-' || regexp_escape(kw.keyword) || '[^/]*-0\.2\.0-probe\.json')
),
nb AS (
  SELECT object_key, count(*) FILTER (WHERE NOT regexp_full_match(line, '[ \t\r\n]*')) AS lines
  FROM measurement_lines GROUP BY object_key
)
SELECT folder_date, keyword, count(*)::BIGINT AS files_all, count(*) FILTER (WHERE kept)::BIGINT AS files_time_glob,
       coalesce(sum(nb.lines) FILTER (WHERE NOT kept), 0)::BIGINT AS lines_missed
FROM m LEFT JOIN nb ON nb.object_key = m.key
GROUP BY folder_date, keyword
