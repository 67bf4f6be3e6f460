SELECT probe_cc AS country, annotations.platform AS platform, test_keys.success AS success,
       avg(test_runtime) AS avg_test_runtime
FROM measurements WHERE test_name = 'vanilla_tor' GROUP BY 1, 2, 3
