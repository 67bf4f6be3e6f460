WITH {{base}}
SELECT b.id, b.bucket_date, b.probe_cc, b.test_name
FROM base b JOIN archive_objects a ON a.key = b.object_key
WHERE regexp_full_match(a.key, 'autoclaved/jsonl/2024-01-28/20240128T[^/][^/][^/][^/][^/]*-tor[^/]*-0\.2\.0-probe\.json')
