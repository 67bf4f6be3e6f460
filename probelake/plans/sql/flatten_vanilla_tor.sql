SELECT annotations.platform AS platform, measurement_start_time AT TIME ZONE 'UTC' AS measurement_start_time,
       probe_cc AS country, probe_city, test_keys.error AS error, test_keys.success AS success,
       test_keys.timeout AS timeout, test_keys.tor_progress_summary AS tor_progress_summary, test_runtime,
       test_start_time AT TIME ZONE 'UTC' AS test_start_time
FROM measurements WHERE test_name = 'vanilla_tor'
