SELECT key FROM archive_objects WHERE starts_with(key, 'autoclaved/jsonl/2024-01-0')
