WITH l AS (
  SELECT test_name, bucket_date - (measurement_start_time AT TIME ZONE 'UTC')::DATE AS lag_days
  FROM measurements WHERE measurement_start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, bucket_date DESC, test_name DESC NULLS LAST, bucket_date DESC, measurement_start_time DESC NULLS LAST) = 1
)
SELECT test_name, count(*)::BIGINT AS measurements, avg(lag_days) AS avg_lag_days,
       max(lag_days)::INTEGER AS max_lag_days, count(*) FILTER (WHERE lag_days >= 2)::BIGINT AS late_measurements
FROM l GROUP BY test_name
