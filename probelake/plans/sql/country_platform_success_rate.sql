WITH l AS (
  SELECT probe_cc AS country, annotations.platform AS platform, test_keys.success AS success
  FROM measurements WHERE test_name = 'vanilla_tor'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_cc DESC NULLS LAST, annotations.platform DESC NULLS LAST, test_keys.success DESC NULLS LAST) = 1
)
SELECT country, platform, count(*)::BIGINT AS attempts, count(success)::BIGINT AS known,
       count(*) FILTER (WHERE success)::BIGINT AS successes,
       CASE WHEN count(success) > 0 THEN count(*) FILTER (WHERE success) / count(success) END AS success_rate
FROM l GROUP BY 1, 2
