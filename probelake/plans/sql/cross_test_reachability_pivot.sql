WITH l AS (
  SELECT probe_cc, bucket_date, test_name, test_keys.success AS success FROM measurements
  WHERE probe_cc IS NOT NULL AND test_name IN ('tor', 'vanilla_tor', 'psiphon')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_cc DESC NULLS LAST, bucket_date DESC, test_name DESC NULLS LAST, test_keys.success DESC NULLS LAST) = 1
)
SELECT probe_cc, bucket_date,
       CASE WHEN count(success) FILTER (WHERE test_name = 'tor') > 0
            THEN count(*) FILTER (WHERE test_name = 'tor' AND success) / count(success) FILTER (WHERE test_name = 'tor') END AS tor_rate,
       CASE WHEN count(success) FILTER (WHERE test_name = 'vanilla_tor') > 0
            THEN count(*) FILTER (WHERE test_name = 'vanilla_tor' AND success) / count(success) FILTER (WHERE test_name = 'vanilla_tor') END AS vanilla_tor_rate,
       CASE WHEN count(success) FILTER (WHERE test_name = 'psiphon') > 0
            THEN count(*) FILTER (WHERE test_name = 'psiphon' AND success) / count(success) FILTER (WHERE test_name = 'psiphon') END AS psiphon_rate,
       count(success)::BIGINT AS known_total
FROM l GROUP BY 1, 2
