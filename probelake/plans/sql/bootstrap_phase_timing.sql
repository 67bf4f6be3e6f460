WITH picked AS (
  SELECT id, batch_id, bucket_date, probe_cc,
         CASE WHEN test_name = 'vanilla_tor' THEN list_transform(
           regexp_extract_all(test_keys.tor_log, '(?m)^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} \[notice\] Bootstrapped [0-9]+%'),
           lambda x: {'percent': regexp_extract(x, '([0-9]+)%$', 1)::INT,
                      'ms': date_diff('millisecond', TIME '00:00:00', x[1:12]::TIME)}) END AS phases
  FROM measurements
),
latest AS (
  SELECT row_number() OVER () AS run, probe_cc, phases FROM picked
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST, bucket_date DESC NULLS LAST,
                             probe_cc DESC NULLS LAST, phases DESC NULLS LAST) = 1
),
named AS (
  SELECT run, probe_cc, n, phases[n].percent AS percent, phases[n].ms AS ms
  FROM (SELECT *, generate_subscripts(phases, 1) AS n FROM latest)
),
reached AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY run, percent ORDER BY n) = 1),
steps AS (
  SELECT probe_cc, lag(percent) OVER w AS from_percent, percent AS to_percent, ms - lag(ms) OVER w AS d
  FROM reached WINDOW w AS (PARTITION BY run ORDER BY n)
),
timed AS (
  SELECT probe_cc, from_percent, to_percent,
         CASE WHEN d > 43200000 THEN d - 86400000 WHEN d < -43200000 THEN d + 86400000 ELSE d END AS ms
  FROM steps WHERE from_percent IS NOT NULL
)
SELECT probe_cc, from_percent, to_percent, count(*) AS runs, median(ms)::DOUBLE AS median_ms, max(ms) AS max_ms
FROM timed GROUP BY probe_cc, from_percent, to_percent
