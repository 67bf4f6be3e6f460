WITH o AS (
  SELECT try_strptime(split_part(substr(key, 18), '/', 1), '%Y-%m-%d')::DATE AS folder_date,
         (last_modified AT TIME ZONE 'UTC')::DATE AS upload_day
  FROM archive_objects
  WHERE starts_with(key, 'autoclaved/jsonl/')
    AND regexp_matches(substr(key, 18), '^[0-9]{4}-[0-9]{2}-[0-9]{2}/')
)
SELECT folder_date, count(*)::BIGINT AS objects,
       count(*) FILTER (WHERE upload_day - folder_date > 0)::BIGINT AS late_objects,
       max(upload_day - folder_date)::INTEGER AS max_delay_days
FROM o WHERE folder_date IS NOT NULL GROUP BY folder_date
