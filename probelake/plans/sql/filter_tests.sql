WITH {{wanted}}
SELECT id, bucket_date, probe_cc, test_name FROM measurements WHERE test_name IN (SELECT test_name FROM wanted)
