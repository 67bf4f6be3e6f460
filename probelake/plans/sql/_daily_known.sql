daily AS (
  SELECT probe_cc, bucket_date, count(*)::BIGINT AS known, count(*) FILTER (WHERE success)::BIGINT AS successes
  FROM (
    SELECT probe_cc, bucket_date, test_keys.success AS success FROM measurements
    WHERE test_name = 'vanilla_tor' AND probe_cc IS NOT NULL AND test_keys.success IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_cc DESC NULLS LAST, bucket_date DESC, test_keys.success DESC NULLS LAST) = 1
  ) GROUP BY 1, 2
)
