WITH o AS (
  SELECT object_key, count(*)::BIGINT AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
  FROM measurement_lines GROUP BY object_key
)
SELECT row_number() OVER (ORDER BY lines DESC, object_key ASC)::INTEGER AS rank, object_key, lines, bytes
FROM o ORDER BY lines DESC, object_key ASC LIMIT 20
