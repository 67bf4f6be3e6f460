WITH {{daily_known}}
SELECT a.probe_cc, a.bucket_date, sum(b.known)::BIGINT AS window_known, sum(b.successes)::BIGINT AS window_successes,
       CASE WHEN sum(b.known) > 0 THEN sum(b.successes) / sum(b.known) END AS rate
FROM daily a JOIN daily b ON b.probe_cc = a.probe_cc AND b.bucket_date BETWEEN a.bucket_date - 6 AND a.bucket_date
GROUP BY a.probe_cc, a.bucket_date
