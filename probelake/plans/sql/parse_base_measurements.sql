WITH {{base}}
SELECT id, bucket_date, probe_cc, test_name FROM base
