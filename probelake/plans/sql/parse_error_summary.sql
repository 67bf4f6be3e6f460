WITH d AS (
  SELECT object_key, line,
         regexp_full_match(line, '[ \t\r\n]*') AS blank,
         NOT regexp_full_match(line, '[ \t\r\n]*') AND json_valid(line) AS valid
  FROM measurement_lines
), t AS (
  SELECT object_key, blank, valid,
         CASE WHEN valid THEN json_type(line::JSON) END AS kind,
         CASE WHEN valid AND json_type(line::JSON) = 'ARRAY' THEN json_array_length(line::JSON) END AS alen,
         CASE WHEN valid THEN json_type(line::JSON) = 'NULL'
                          OR (json_type(line::JSON) = 'OBJECT' AND len(json_keys(line::JSON)) = 0) END AS empty_doc
  FROM d
)
SELECT object_key, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND NOT valid)::BIGINT AS invalid_lines,
       count(*) FILTER (WHERE kind = 'ARRAY')::BIGINT AS array_lines,
       count(*) FILTER (WHERE empty_doc)::BIGINT AS empty_docs,
       sum(CASE WHEN blank THEN 0 WHEN kind = 'ARRAY' THEN alen ELSE 1 END)::BIGINT AS rows_out
FROM t GROUP BY object_key
