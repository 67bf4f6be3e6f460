WITH l AS (
  SELECT probe_asn, bucket_date, test_keys.success AS success FROM measurements
  WHERE test_name = 'vanilla_tor' AND probe_asn IS NOT NULL AND test_keys.success IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_asn DESC NULLS LAST,
                                                      bucket_date DESC, test_keys.success DESC NULLS LAST) = 1
)
SELECT probe_asn, bucket_date, count(*)::BIGINT AS known, count(*) FILTER (WHERE success)::BIGINT AS successes,
       count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM l GROUP BY 1, 2
