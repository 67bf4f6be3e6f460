WITH l AS (
  SELECT probe_asn, bucket_date, test_keys.success AS success FROM measurements
  WHERE test_name = 'vanilla_tor' AND probe_asn IS NOT NULL AND test_keys.success IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_asn DESC NULLS LAST,
                                                      bucket_date DESC, test_keys.success DESC NULLS LAST) = 1
), d AS (
  SELECT probe_asn, bucket_date, count(*) AS known, count(*) FILTER (WHERE success) / count(*) AS rate
  FROM l GROUP BY 1, 2
), s AS (
  SELECT a.probe_asn, a.bucket_date, a.known, a.rate,
         (SELECT avg(b.rate) FROM d b WHERE b.probe_asn = a.probe_asn AND b.bucket_date BETWEEN a.bucket_date - 7 AND a.bucket_date - 1) AS baseline,
         (SELECT count(*) FROM d b WHERE b.probe_asn = a.probe_asn AND b.bucket_date BETWEEN a.bucket_date - 7 AND a.bucket_date - 1) AS days
  FROM d a
)
SELECT probe_asn, bucket_date AS onset_day, known::BIGINT AS known, rate, baseline
FROM s WHERE known >= 10 AND days >= 3 AND rate <= baseline - 0.5
QUALIFY row_number() OVER (PARTITION BY probe_asn ORDER BY bucket_date) = 1
