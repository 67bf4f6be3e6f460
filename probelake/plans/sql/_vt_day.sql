{{records}},
vt AS (
  SELECT json_extract_string(r.rec, '$.probe_cc') AS country,
         CASE WHEN json_type(r.rec, '$.annotations') = 'OBJECT' THEN json_extract_string(r.rec, '$.annotations.platform') END AS platform,
         CASE WHEN json_type(r.rec, '$.test_keys') = 'OBJECT' AND json_type(r.rec, '$.test_keys.success') = 'BOOLEAN'
              THEN json_extract(r.rec, '$.test_keys.success')::BOOLEAN END AS success,
         CASE WHEN json_type(r.rec, '$.test_runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract(r.rec, '$.test_runtime')::DOUBLE END AS test_runtime
  FROM records r JOIN archive_objects a ON a.key = r.object_key
  WHERE regexp_full_match(a.key, 'autoclaved/jsonl/2024-01-28/20240128T[^/][^/][^/][^/][^/]*-vanilla_tor[^/]*-0\.2\.0-probe\.json')
)
