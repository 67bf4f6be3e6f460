SELECT date_trunc('hour', measurement_start_time AT TIME ZONE 'UTC') AS hour, test_name,
       count(DISTINCT id)::BIGINT AS measurements
FROM measurements GROUP BY 1, 2
