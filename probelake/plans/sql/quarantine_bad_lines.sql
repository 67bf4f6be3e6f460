WITH d AS (
  SELECT object_key, line_no, line,
         regexp_full_match(line, '[ \t\r\n]*') AS blank,
         json_valid(line) AS valid
  FROM measurement_lines
), v AS (
  SELECT object_key, line_no, blank, valid,
         CASE WHEN valid THEN json_type(line::JSON) END AS kind,
         CASE WHEN valid AND json_type(line::JSON) = 'ARRAY' THEN json_extract(line::JSON, '$[*]')
              WHEN valid AND json_type(line::JSON) = 'OBJECT' THEN [line::JSON] END AS elems
  FROM d
), r AS (
  SELECT object_key, line_no,
         CASE WHEN NOT valid THEN 'invalid_json'
              WHEN elems IS NULL OR len(list_filter(elems, lambda e: json_type(e) <> 'OBJECT')) > 0 THEN 'not_object'
              WHEN len(list_filter(elems, lambda e: coalesce(json_type(e, '$.id') <> 'VARCHAR' OR json_extract_string(e, '$.id') = '', TRUE))) > 0 THEN 'bad_id'
              WHEN len(list_filter(elems, lambda e: coalesce(json_type(e, '$.test_name') <> 'VARCHAR' OR json_extract_string(e, '$.test_name') = '', TRUE))) > 0 THEN 'bad_test_name'
         END AS reason
  FROM v
  WHERE NOT blank AND NOT coalesce(kind = 'ARRAY' AND len(elems) = 0, FALSE)
)
SELECT object_key, line_no, reason FROM r WHERE reason IS NOT NULL
