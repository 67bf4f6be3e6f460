SELECT id, probe_cc AS country, annotations.platform AS platform, test_keys.success AS success
FROM measurements WHERE test_name = 'vanilla_tor' AND probe_cc IN ('DE', 'RU', 'US')
