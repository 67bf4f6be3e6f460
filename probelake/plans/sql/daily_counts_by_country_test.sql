SELECT bucket_date, probe_cc, test_name, count(DISTINCT id)::BIGINT AS measurements, count(*)::BIGINT AS rows
FROM measurements GROUP BY 1, 2, 3
