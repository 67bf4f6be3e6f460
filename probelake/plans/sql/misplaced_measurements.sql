WITH {{records}},
named AS (
  SELECT DISTINCT object_key, line_no, json_extract_string(rec, '$.report_id') AS report_id
  FROM records WHERE json_type(rec, '$.report_id') = 'VARCHAR'
), misplaced AS (SELECT * FROM named WHERE NOT contains(object_key, report_id)),
homes AS (
  SELECT report_id, list_sort(list(key)) AS homes
  FROM (SELECT DISTINCT report_id FROM misplaced) JOIN archive_objects ON contains(key, report_id) GROUP BY report_id
)
SELECT object_key, line_no, report_id, coalesce(homes, []) AS homes FROM misplaced LEFT JOIN homes USING (report_id)
