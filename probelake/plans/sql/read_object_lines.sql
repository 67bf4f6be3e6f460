SELECT a.key, l.line_no, l.line
FROM archive_objects a JOIN measurement_lines l ON l.object_key = a.key
WHERE starts_with(a.key, 'autoclaved/jsonl/2024-01-1')
