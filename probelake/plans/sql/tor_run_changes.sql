WITH seen AS (
  SELECT probe_asn, measurement_start_time AS started, success FROM tor_runs
  UNION ALL
  SELECT probe_asn, measurement_start_time, test_keys.success FROM measurements WHERE test_name = 'vanilla_tor'
), states AS (
  SELECT probe_asn, started, bool_or(success) AS ok FROM seen
  WHERE success IS NOT NULL AND started IS NOT NULL AND probe_asn <> 'AS0' GROUP BY probe_asn, started
)
SELECT run_id, r.probe_asn, measurement_start_time, success, ok AS previous_success, started AS previous_start,
       CASE WHEN success IS NULL OR ok IS NULL THEN 'unknown'
            WHEN ok AND NOT success THEN 'new_failure' WHEN NOT ok AND NOT success THEN 'still_failing'
            WHEN NOT ok THEN 'recovered' ELSE 'still_working' END AS change
FROM tor_runs r ASOF LEFT JOIN states s ON r.probe_asn = s.probe_asn AND r.measurement_start_time > s.started
