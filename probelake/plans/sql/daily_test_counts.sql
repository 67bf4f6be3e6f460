SELECT bucket_date, test_name, count(*)::BIGINT AS count FROM measurements GROUP BY bucket_date, test_name
