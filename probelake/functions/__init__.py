"""Column expressions: key parsing, tolerant JSON parsing and UTC time helpers."""
