WITH d AS (SELECT bucket_date, test_name, count(*)::BIGINT AS count FROM measurements GROUP BY bucket_date, test_name)
SELECT row_number() OVER (ORDER BY bucket_date ASC NULLS FIRST, test_name COLLATE "C" ASC NULLS FIRST)::INTEGER AS position,
       bucket_date, test_name, count
FROM d ORDER BY position
