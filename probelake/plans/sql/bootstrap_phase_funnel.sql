WITH l AS (
  SELECT probe_cc, test_keys.tor_progress AS progress FROM measurements
  WHERE test_name = 'vanilla_tor' AND test_keys.tor_progress IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, probe_cc DESC NULLS LAST,
                                                      test_keys.tor_progress DESC NULLS LAST) = 1
)
SELECT probe_cc, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE progress >= 5) / count(*) AS reached_5,
       count(*) FILTER (WHERE progress >= 10) / count(*) AS reached_10,
       count(*) FILTER (WHERE progress >= 25) / count(*) AS reached_25,
       count(*) FILTER (WHERE progress >= 45) / count(*) AS reached_45,
       count(*) FILTER (WHERE progress >= 75) / count(*) AS reached_75,
       count(*) FILTER (WHERE progress >= 85) / count(*) AS reached_85,
       count(*) FILTER (WHERE progress >= 90) / count(*) AS reached_90,
       count(*) FILTER (WHERE progress >= 100) / count(*) AS reached_100
FROM l GROUP BY probe_cc
