WITH {{base}}
SELECT object_key, line_no, id, bucket_date, probe_cc, test_name,
       CASE WHEN json_type(rec, '$.measurement_start_time') = 'VARCHAR'
              THEN coalesce(try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%dT%H:%M:%SZ'))
            WHEN json_type(rec, '$.measurement_start_time') IN ('BIGINT', 'UBIGINT')
              THEN (to_timestamp(json_extract(rec, '$.measurement_start_time')::BIGINT) AT TIME ZONE 'UTC') END
         AS measurement_start_time,
       CASE WHEN json_type(rec, '$.test_runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(rec, '$.test_runtime')::DOUBLE END AS test_runtime,
       CASE WHEN json_type(rec, '$.annotations') = 'OBJECT' THEN json_extract_string(rec, '$.annotations.platform') END AS platform,
       CASE WHEN json_type(rec, '$.test_keys') = 'OBJECT' AND json_type(rec, '$.test_keys.success') = 'BOOLEAN'
            THEN json_extract(rec, '$.test_keys.success')::BOOLEAN END AS success
FROM base
