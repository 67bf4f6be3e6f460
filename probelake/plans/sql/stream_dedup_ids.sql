WITH {{base}}
SELECT DISTINCT id FROM base WHERE id IS NOT NULL
