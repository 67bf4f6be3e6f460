WITH {{base}},
web AS (
  SELECT id, probe_cc, bucket_date, json_extract_string(rec, '$.probe_asn') AS probe_asn,
         lower(regexp_extract(json_extract_string(rec, '$.input'), '://([^/?#]*)', 1)) AS site,
         CASE WHEN json_type(rec, '$.test_keys.blocking') = 'VARCHAR'
              THEN json_extract_string(rec, '$.test_keys.blocking') END AS means,
         coalesce(json_type(rec, '$.test_keys.blocking') = 'BOOLEAN'
                  AND json_extract_string(rec, '$.test_keys.blocking') = 'false', false) AS works
  FROM base
  WHERE test_name = 'web_connectivity' AND id IS NOT NULL AND json_type(rec, '$.input') = 'VARCHAR'
    AND contains(json_extract_string(rec, '$.input'), '://')
)
SELECT probe_cc, site, count(DISTINCT id) AS measurements,
       count(DISTINCT id) FILTER (means IS NOT NULL OR works) AS known,
       count(DISTINCT id) FILTER (means IS NOT NULL) AS blocked,
       list_sort(list(DISTINCT means) FILTER (means IS NOT NULL)) AS means,
       count(DISTINCT probe_asn) FILTER (means IS NOT NULL) AS networks,
       min(bucket_date) FILTER (means IS NOT NULL) AS first_day, max(bucket_date) FILTER (means IS NOT NULL) AS last_day
FROM web GROUP BY probe_cc, site HAVING count(means) > 0
