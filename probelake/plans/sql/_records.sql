-- Tolerant parse of raw lines: one record per object line or array element.
-- Blank lines give nothing; invalid text, null and scalars give one NULL record;
-- an array gives one record per element, a NULL one for elements that aren't objects.
_docs AS (
  SELECT object_key, line_no, line,
         CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
              WHEN NOT json_valid(line) THEN 'invalid'
              ELSE json_type(line::JSON) END AS kind
  FROM measurement_lines
),
_arrays AS (
  SELECT object_key, line_no, line, json_extract(line::JSON, '$[*]') AS elems
  FROM _docs WHERE kind = 'ARRAY'
),
records AS (
  SELECT object_key, line_no, 0 AS element, CASE WHEN kind = 'OBJECT' THEN line::JSON END AS rec
  FROM _docs WHERE kind NOT IN ('blank', 'ARRAY')
  UNION ALL
  SELECT object_key, line_no, element, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS rec
  FROM (SELECT object_key, line_no, unnest(elems) AS v, generate_subscripts(elems, 1) - 1 AS element FROM _arrays)
)
