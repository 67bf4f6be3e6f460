WITH g AS (
  SELECT bucket_date, software_name, software_version, count(DISTINCT id)::BIGINT AS measurements
  FROM measurements GROUP BY 1, 2, 3
), d AS (
  SELECT bucket_date, count(DISTINCT id)::BIGINT AS day_total FROM measurements GROUP BY 1
)
SELECT g.bucket_date, g.software_name, g.software_version, g.measurements, d.day_total,
       CASE WHEN d.day_total > 0 THEN g.measurements / d.day_total END AS share
FROM g JOIN d ON g.bucket_date IS NOT DISTINCT FROM d.bucket_date
