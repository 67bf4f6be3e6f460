-- Base measurement fields of each parsed record.
{{records}},
base AS (
  SELECT object_key, line_no, element,
         json_extract_string(rec, '$.id') AS id,
         CASE WHEN json_type(rec, '$.bucket_date') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(rec, '$.bucket_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(json_extract_string(rec, '$.bucket_date'), '%Y-%m-%d')::DATE END AS bucket_date,
         json_extract_string(rec, '$.probe_cc') AS probe_cc,
         json_extract_string(rec, '$.test_name') AS test_name,
         rec
  FROM records
)
