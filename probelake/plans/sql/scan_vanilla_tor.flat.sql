WITH {{records}},
f AS (
  SELECT rec,
         CASE WHEN json_type(rec, '$.annotations') = 'OBJECT' THEN rec -> '$.annotations' END AS ann,
         CASE WHEN json_type(rec, '$.test_keys') = 'OBJECT' THEN rec -> '$.test_keys' END AS tk
  FROM records
)
SELECT json_extract_string(ann, '$.platform') AS annotations_platform,
       json_extract_string(rec, '$.backend_version') AS backend_version,
       CASE WHEN json_type(rec, '$.bucket_date') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(rec, '$.bucket_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(json_extract_string(rec, '$.bucket_date'), '%Y-%m-%d')::DATE END AS bucket_date,
       json_extract_string(rec, '$.data_format_version') AS data_format_version,
       json_extract_string(rec, '$.id') AS id,
       json_extract_string(rec, '$.input') AS input,
       CASE WHEN json_type(rec, '$.measurement_start_time') = 'VARCHAR'
              THEN coalesce(try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%dT%H:%M:%SZ'))
            WHEN json_type(rec, '$.measurement_start_time') IN ('BIGINT', 'UBIGINT')
              THEN (to_timestamp(json_extract(rec, '$.measurement_start_time')::BIGINT) AT TIME ZONE 'UTC') END
         AS measurement_start_time,
       json_extract_string(rec, '$.probe_asn') AS probe_asn,
       json_extract_string(rec, '$.probe_cc') AS probe_cc,
       json_extract_string(rec, '$.probe_city') AS probe_city,
       json_extract_string(rec, '$.probe_ip') AS probe_ip,
       json_extract_string(rec, '$.report_filename') AS report_filename,
       json_extract_string(rec, '$.report_id') AS report_id,
       json_extract_string(rec, '$.software_name') AS software_name,
       json_extract_string(rec, '$.software_version') AS software_version,
       json_extract_string(tk, '$.error') AS test_keys_error,
       CASE WHEN json_type(tk, '$.success') = 'BOOLEAN' THEN json_extract(tk, '$.success')::BOOLEAN END AS test_keys_success,
       CASE WHEN json_type(tk, '$.timeout') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(tk, '$.timeout') AS BIGINT) END
         AS test_keys_timeout,
       json_extract_string(tk, '$.tor_progress_summary') AS test_keys_tor_progress_summary,
       json_extract_string(rec, '$.test_name') AS test_name,
       CASE WHEN json_type(rec, '$.test_runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(rec, '$.test_runtime')::DOUBLE END AS test_runtime,
       json_extract_string(rec, '$.test_version') AS test_version
FROM f
