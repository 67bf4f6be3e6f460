WITH picked AS (
  SELECT id, probe_cc AS cc, probe_asn AS asn, test_name AS test, test_runtime AS runtime, test_keys.success AS success
  FROM measurements
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, cc DESC NULLS LAST, asn DESC NULLS LAST,
                             test DESC NULLS LAST, runtime DESC NULLS LAST, success DESC NULLS LAST) = 1
), known AS (
  SELECT cc, asn, test, runtime, success FROM picked WHERE success IS NOT NULL
), spread AS (
  SELECT known.*, level, all_tests FROM known, (VALUES ('world'), ('country'), ('network')) l(level), (VALUES (false), (true)) t(all_tests)
)
SELECT level, CASE WHEN level <> 'world' THEN cc END AS probe_cc, CASE WHEN level = 'network' THEN asn END AS probe_asn,
       all_tests, CASE WHEN NOT all_tests THEN test END AS test_name,
       count(*) AS measurements, count(*) FILTER (success) AS successes, count(DISTINCT asn) AS networks, median(runtime) AS median_runtime
FROM spread GROUP BY 1, 2, 3, 4, 5
