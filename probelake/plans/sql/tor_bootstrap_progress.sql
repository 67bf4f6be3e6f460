SELECT probe_cc, test_keys.tor_progress_tag AS tag, count(*)::BIGINT AS failures,
       avg(test_keys.tor_progress) AS avg_progress, avg(test_runtime) AS avg_runtime
FROM measurements WHERE test_name = 'vanilla_tor' AND test_keys.success = false
GROUP BY 1, 2
