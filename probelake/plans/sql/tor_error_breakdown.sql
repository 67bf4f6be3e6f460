SELECT probe_cc, test_name, lower(regexp_replace(test_keys.error, '^\s+|\s+$', '', 'g')) AS error, count(*)::BIGINT AS failures
FROM measurements
WHERE test_name IN ('vanilla_tor', 'tor', 'bridge_reachability') AND test_keys.success = false
GROUP BY 1, 2, 3
