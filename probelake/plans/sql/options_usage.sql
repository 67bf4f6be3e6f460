WITH u AS (SELECT test_name, id, unnest(options) AS option FROM measurements)
SELECT test_name, option, count(*)::BIGINT AS uses, count(DISTINCT id)::BIGINT AS measurements
FROM u WHERE option IS NOT NULL GROUP BY 1, 2
