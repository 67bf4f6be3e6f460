WITH {{daily_known}},
r AS (SELECT *, successes / known AS rate FROM daily),
s AS (
  SELECT a.probe_cc, a.bucket_date, a.known, a.rate,
         (SELECT avg(b.rate) FROM r b WHERE b.probe_cc = a.probe_cc AND b.bucket_date BETWEEN a.bucket_date - 7 AND a.bucket_date - 1) AS baseline,
         (SELECT count(*) FROM r b WHERE b.probe_cc = a.probe_cc AND b.bucket_date BETWEEN a.bucket_date - 7 AND a.bucket_date - 1)::INTEGER AS baseline_days
  FROM r a
)
SELECT * FROM s WHERE known >= 20 AND baseline_days >= 3 AND rate <= baseline - 0.2
