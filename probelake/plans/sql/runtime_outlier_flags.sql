WITH p AS (
  SELECT DISTINCT test_name, id, test_runtime FROM measurements
  WHERE test_name IS NOT NULL AND test_runtime IS NOT NULL
), m AS (SELECT test_name, median(test_runtime) AS med FROM p GROUP BY test_name),
d AS (SELECT p.test_name, median(abs(p.test_runtime - m.med)) AS mad FROM p JOIN m USING (test_name) GROUP BY p.test_name)
SELECT p.test_name, p.id, p.test_runtime, m.med, d.mad
FROM p JOIN m USING (test_name) JOIN d USING (test_name)
WHERE d.mad > 0 AND p.test_runtime > m.med + 5 * d.mad
