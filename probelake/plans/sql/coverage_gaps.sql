WITH {{wanted}},
present AS (
  SELECT probe_cc, test_name, list(DISTINCT bucket_date) AS days FROM measurements
  WHERE probe_cc IS NOT NULL AND test_name IN (SELECT test_name FROM wanted)
    AND bucket_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
  GROUP BY probe_cc, test_name
)
SELECT probe_cc, test_name,
       unnest(list_filter(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY)::DATE[],
                          lambda d: NOT list_contains(days, d))) AS missing_day
FROM present
