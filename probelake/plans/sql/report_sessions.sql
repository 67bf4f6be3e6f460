WITH f AS (
  SELECT report_id, id, min(measurement_start_time) AT TIME ZONE 'UTC' AS t
  FROM measurements WHERE measurement_start_time IS NOT NULL GROUP BY report_id, id
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM f WINDOW w AS (PARTITION BY report_id ORDER BY t, id)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY report_id ORDER BY t, id ROWS UNBOUNDED PRECEDING) AS session_no FROM g
)
SELECT report_id, session_no::INTEGER AS session_no, min(t) AS session_start, max(t) AS session_end,
       count(*)::BIGINT AS measurements
FROM s GROUP BY report_id, session_no
