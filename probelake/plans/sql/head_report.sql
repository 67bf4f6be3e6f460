SELECT probe_cc AS country, annotations.platform AS platform, test_keys.success AS success, count(*)::BIGINT AS count
FROM measurements WHERE test_name = 'vanilla_tor' GROUP BY 1, 2, 3
ORDER BY country ASC NULLS FIRST, platform ASC NULLS FIRST, success ASC NULLS FIRST
LIMIT 20
