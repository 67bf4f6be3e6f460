WITH {{base}},
arrived AS (
  SELECT json_extract_string(rec, '$.report_id') AS report_id, id, object_key, arrived_at
  FROM base JOIN line_arrivals USING (object_key, line_no)
  WHERE json_type(rec, '$.report_id') = 'VARCHAR'
), gaps AS (
  SELECT *, coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY report_id ORDER BY arrived_at) > INTERVAL 24 HOURS, FALSE) AS gap
  FROM arrived
), periods AS (
  SELECT *, count(*) FILTER (gap) OVER (PARTITION BY report_id ORDER BY arrived_at) AS gaps_before FROM gaps
)
SELECT report_id, min(arrived_at) AS opened_at, max(arrived_at) AS last_arrival,
       count(DISTINCT id) AS measurements, count(DISTINCT object_key) AS objects
FROM periods WHERE gaps_before = 0 GROUP BY report_id
