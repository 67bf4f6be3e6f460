WITH r AS (
  SELECT test_name, test_keys.transport_name AS transport, test_keys.success AS success,
         lower(regexp_replace(test_keys.error, '^\s+|\s+$', '', 'g')) AS error
  FROM measurements WHERE test_name IN ('vanilla_tor', 'tor', 'bridge_reachability')
)
SELECT test_name, transport, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE success = false)::BIGINT AS failures,
       count(*) FILTER (WHERE success IS NULL)::BIGINT AS unknown,
       CASE WHEN count(success) > 0 THEN count(*) FILTER (WHERE success = false) / count(success) END AS failure_rate,
       count(*) FILTER (WHERE success = false AND contains(error, 'timeout'))::BIGINT AS timed_out
FROM r GROUP BY 1, 2
