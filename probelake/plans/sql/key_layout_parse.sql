WITH k AS (
  SELECT key,
         regexp_full_match(key, 'autoclaved/jsonl/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{8}T[0-9]{6}Z)-([A-Z]{2})-(AS[0-9]+)-([a-z_]+)-([^/ -]+)-0\.2\.0-probe\.json') AS valid
  FROM archive_objects WHERE starts_with(key, 'autoclaved/jsonl/')
), p AS (
  SELECT key, valid,
         regexp_extract(key, '^autoclaved/jsonl/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{8}T[0-9]{6}Z)-([A-Z]{2})-(AS[0-9]+)-([a-z_]+)-([^/ -]+)-0\.2\.0-probe\.json$',
                        ['d', 's', 'cc', 'asn', 't', 'rid']) AS g
  FROM k
)
SELECT key, valid,
       CASE WHEN valid THEN try_strptime(g.d, '%Y-%m-%d')::DATE END AS folder_date,
       CASE WHEN valid THEN try_strptime(g.s, '%Y%m%dT%H%M%SZ')::TIMESTAMP END AS file_stamp,
       CASE WHEN valid THEN g.cc END AS country,
       CASE WHEN valid THEN g.asn END AS asn,
       CASE WHEN valid THEN g.t END AS test_name,
       CASE WHEN valid THEN g.rid END AS report_id
FROM p
