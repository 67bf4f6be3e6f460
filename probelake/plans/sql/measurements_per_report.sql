SELECT report_id, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS measurements,
       min(measurement_start_time) AT TIME ZONE 'UTC' AS first_start,
       max(measurement_start_time) AT TIME ZONE 'UTC' AS last_start,
       count(DISTINCT bucket_date)::BIGINT AS buckets
FROM measurements GROUP BY report_id
