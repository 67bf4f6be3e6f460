WITH v AS (
  SELECT id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
         min(bucket_date) AS first_bucket, max(bucket_date) AS last_bucket
  FROM measurements GROUP BY id HAVING count(*) > 1
), dv AS (
  SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM measurements) GROUP BY id
)
SELECT v.id, v.copies::BIGINT AS copies, dv.versions::BIGINT AS versions, v.batches::BIGINT AS batches,
       v.first_bucket, v.last_bucket
FROM v JOIN dv ON dv.id = v.id
