WITH {{wanted}}
SELECT count(*)::BIGINT AS row_count FROM measurements WHERE test_name IN (SELECT test_name FROM wanted)
