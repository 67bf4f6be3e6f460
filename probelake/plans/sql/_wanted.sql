wanted AS (SELECT DISTINCT test_name FROM test_catalog WHERE wanted AND test_name IS NOT NULL)
