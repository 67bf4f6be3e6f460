WITH l AS (
  SELECT probe_asn, test_keys.success AS success FROM measurements
  WHERE test_name = 'vanilla_tor' AND probe_asn IS NOT NULL AND test_keys.success IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_asn DESC NULLS LAST, test_keys.success DESC NULLS LAST) = 1
), a AS (
  SELECT probe_asn, count(*)::BIGINT AS known, count(*) FILTER (WHERE NOT success)::BIGINT AS failures,
         count(*) FILTER (WHERE NOT success) / count(*) AS failure_rate
  FROM l GROUP BY probe_asn HAVING count(*) >= 30
)
SELECT row_number() OVER (ORDER BY failure_rate DESC, known DESC, probe_asn ASC)::INTEGER AS rank,
       probe_asn, known, failures, failure_rate
FROM a ORDER BY rank LIMIT 10
