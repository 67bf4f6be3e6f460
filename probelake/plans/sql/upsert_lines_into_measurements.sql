WITH {{records}},
p AS (
  SELECT r.object_key, r.line_no, r.element, r.rec, a.last_modified, json_extract_string(r.rec, '$.id') AS id
  FROM records r LEFT JOIN archive_objects a ON a.key = r.object_key
),
pw AS (
  SELECT * FROM p WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST, line_no DESC, element DESC, object_key DESC) = 1
),
e AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, bucket_date DESC NULLS LAST,
    probe_cc DESC NULLS LAST, probe_asn DESC NULLS LAST, probe_city DESC NULLS LAST, probe_ip DESC NULLS LAST,
    test_name DESC NULLS LAST, test_version DESC NULLS LAST, software_name DESC NULLS LAST, software_version DESC NULLS LAST,
    backend_version DESC NULLS LAST, data_format_version DESC NULLS LAST, input DESC NULLS LAST, input_hashes DESC NULLS LAST,
    options DESC NULLS LAST, report_id DESC NULLS LAST, report_filename DESC NULLS LAST, measurement_start_time DESC NULLS LAST,
    test_start_time DESC NULLS LAST, test_runtime DESC NULLS LAST, annotations DESC NULLS LAST, test_keys DESC NULLS LAST) = 1
)
SELECT id,
       CASE WHEN json_type(rec, '$.bucket_date') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(rec, '$.bucket_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(json_extract_string(rec, '$.bucket_date'), '%Y-%m-%d')::DATE END AS bucket_date,
       json_extract_string(rec, '$.probe_cc') AS probe_cc,
       json_extract_string(rec, '$.probe_asn') AS probe_asn,
       json_extract_string(rec, '$.test_name') AS test_name,
       CASE WHEN json_type(rec, '$.measurement_start_time') = 'VARCHAR'
              THEN coalesce(try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(json_extract_string(rec, '$.measurement_start_time'), '%Y-%m-%dT%H:%M:%SZ'))
            WHEN json_type(rec, '$.measurement_start_time') IN ('BIGINT', 'UBIGINT')
              THEN (to_timestamp(json_extract(rec, '$.measurement_start_time')::BIGINT) AT TIME ZONE 'UTC') END
         AS measurement_start_time,
       CASE WHEN json_type(rec, '$.test_runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(rec, '$.test_runtime')::DOUBLE END AS test_runtime,
       CASE WHEN json_type(rec, '$.test_keys') = 'OBJECT' AND json_type(rec, '$.test_keys.success') = 'BOOLEAN'
            THEN json_extract(rec, '$.test_keys.success')::BOOLEAN END AS success,
       TRUE AS from_batch
FROM pw
UNION ALL
SELECT id, bucket_date, probe_cc, probe_asn, test_name, measurement_start_time AT TIME ZONE 'UTC', test_runtime,
       test_keys.success, FALSE
FROM e WHERE id NOT IN (SELECT id FROM pw)
