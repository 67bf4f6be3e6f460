SELECT sha256(line) AS line_sha256, count(*)::BIGINT AS copies, count(DISTINCT object_key)::BIGINT AS objects,
       min(object_key) AS first_object, max(strlen(line))::INTEGER AS line_bytes
FROM measurement_lines WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
GROUP BY 1 HAVING count(*) > 1
