"""Sources and sinks: warehouse tables, archive listings and content, scans and writers."""
