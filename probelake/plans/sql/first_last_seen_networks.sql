SELECT probe_cc, probe_asn,
       min(measurement_start_time) AT TIME ZONE 'UTC' AS first_seen,
       max(measurement_start_time) AT TIME ZONE 'UTC' AS last_seen,
       count(DISTINCT bucket_date)::BIGINT AS active_days, count(DISTINCT report_id)::BIGINT AS reports,
       count(DISTINCT id)::BIGINT AS measurements
FROM measurements GROUP BY 1, 2
