WITH picked AS (
  SELECT id, batch_id, bucket_date, probe_asn, measurement_start_time, test_keys.success AS success,
         test_name = 'vanilla_tor' AND NOT test_keys.success AS failed_run,
         lower(test_name) <> 'vanilla_tor' AND test_keys.success IS NOT NULL AS witness
  FROM measurements
),
latest AS (
  SELECT * FROM picked
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST, bucket_date DESC NULLS LAST,
                             probe_asn DESC NULLS LAST, measurement_start_time DESC NULLS LAST, success DESC NULLS LAST,
                             failed_run DESC NULLS LAST, witness DESC NULLS LAST) = 1
),
counted AS (
  SELECT r.id, r.probe_asn, r.measurement_start_time,
         count(*) FILTER (w.success) AS worked, count(*) FILTER (NOT w.success) AS failed
  FROM latest r LEFT JOIN (SELECT * FROM latest WHERE witness AND probe_asn <> 'AS0') w
    ON w.probe_asn = r.probe_asn
   AND w.measurement_start_time BETWEEN r.measurement_start_time - INTERVAL 6 HOUR
                                    AND r.measurement_start_time + INTERVAL 6 HOUR
  WHERE r.failed_run
  GROUP BY ALL
)
SELECT *, CASE WHEN worked > 0 THEN 'tor_only' WHEN failed > 0 THEN 'network_down' ELSE 'unclear' END AS verdict
FROM counted
