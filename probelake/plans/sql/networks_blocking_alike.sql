WITH {{records}},
web AS (
  SELECT json_extract_string(rec, '$.probe_asn') AS network,
         lower(regexp_extract(json_extract_string(rec, '$.input'), '://([^/?#]*)', 1)) AS site,
         CASE WHEN json_type(rec, '$.test_keys.blocking') = 'VARCHAR' THEN true
              WHEN json_extract_string(rec, '$.test_keys.blocking') = 'false' THEN false END AS blocks
  FROM records
  WHERE json_extract_string(rec, '$.test_name') = 'web_connectivity' AND json_type(rec, '$.probe_asn') = 'VARCHAR'
    AND json_extract_string(rec, '$.probe_asn') <> 'AS0' AND json_type(rec, '$.input') = 'VARCHAR'
    AND contains(json_extract_string(rec, '$.input'), '://')
), states AS (SELECT network, site, bool_or(blocks) AS blocks FROM web WHERE blocks IS NOT NULL GROUP BY network, site),
pairs AS (
  SELECT a.network AS network_a, b.network AS network_b, count(*) FILTER (a.blocks AND b.blocks) AS both_block,
         count(*) FILTER (a.blocks <> b.blocks) AS one_blocks
  FROM states a JOIN states b ON a.site = b.site AND a.network < b.network GROUP BY a.network, b.network
)
SELECT *, both_block / (both_block + one_blocks) AS similarity FROM pairs WHERE both_block > 0
