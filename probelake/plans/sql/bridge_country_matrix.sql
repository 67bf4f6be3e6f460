WITH picked AS (
  SELECT id, batch_id, bucket_date, CASE WHEN test_name = 'bridge_reachability' THEN input END AS bridge,
         upper(probe_cc) AS country, test_keys.success AS success
  FROM measurements
),
latest AS (
  SELECT * FROM picked
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC NULLS LAST, bucket_date DESC NULLS LAST,
                             bridge DESC NULLS LAST, country DESC NULLS LAST, success DESC NULLS LAST) = 1
),
per AS (
  SELECT bridge, country, count(*) AS known, count(*) FILTER (success) AS reached
  FROM latest WHERE bridge IS NOT NULL AND country IS NOT NULL AND success IS NOT NULL
  GROUP BY ALL
),
elsewhere AS (
  SELECT a.bridge, a.country, a.known, a.reached,
         coalesce(sum(b.known), 0)::BIGINT AS known_elsewhere, coalesce(sum(b.reached), 0)::BIGINT AS reached_elsewhere
  FROM per a LEFT JOIN per b ON a.bridge = b.bridge AND a.country <> b.country
  GROUP BY ALL
)
SELECT *, CASE WHEN reached > 0 THEN 'reachable' WHEN reached_elsewhere > 0 THEN 'blocked'
               WHEN known_elsewhere > 0 THEN 'dead' ELSE 'unclear' END AS verdict
FROM elsewhere
