WITH p AS (
  SELECT probe_asn, probe_cc, count(DISTINCT id) AS measurements FROM measurements
  WHERE probe_asn IS NOT NULL AND probe_cc IS NOT NULL GROUP BY 1, 2
)
SELECT probe_asn, count(*)::BIGINT AS countries, sum(measurements)::BIGINT AS measurements,
       string_agg(probe_cc, ',' ORDER BY probe_cc COLLATE "C") AS country_codes
FROM p GROUP BY probe_asn HAVING count(*) > 1
